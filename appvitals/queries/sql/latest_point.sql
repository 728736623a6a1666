WITH points AS (${recent_points})
SELECT metric, t_15m, value, previous_value, deviation, lower, upper, is_alert
FROM (${verdicts}) QUALIFY t_15m = max(t_15m) OVER (PARTITION BY metric)
