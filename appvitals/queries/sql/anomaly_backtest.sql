WITH points AS (${all_points})
SELECT metric, t_15m, value, lower, upper, is_alert FROM (${verdicts})
