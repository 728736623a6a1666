WITH points AS (${recent_points})
SELECT metric, t_15m, value, q25, q75, q75 - q25 AS iqr,
    avg(q25 - 5 * (q75 - q25)) OVER centred AS lower, avg(q75 + 5 * (q75 - q25)) OVER centred AS upper
FROM (${verdicts}) WHERE metric IN (SELECT metric FROM metric_registry)
WINDOW centred AS (PARTITION BY metric ORDER BY t_15m ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
