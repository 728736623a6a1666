WITH points AS (SELECT 0 AS scope, * FROM (${stream_bucket_metrics}))
SELECT metric, t_15m, value, previous_value, deviation, lower, upper FROM (${verdicts}) WHERE is_alert
