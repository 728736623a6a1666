WITH points AS (SELECT * FROM (${all_points}) WHERE value IS NOT NULL),
baselines AS (
    SELECT own.metric, own.t_15m, own.value, list(earlier.value ORDER BY earlier.value) AS baseline
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS back FROM points) AS own
    JOIN points AS earlier ON earlier.metric = own.metric AND earlier.t_15m = own.t_15m - to_days(back)
    GROUP BY ALL HAVING count(*) = 5
)
SELECT metric, t_15m, value,
    baseline[2] - 5 * (baseline[4] - baseline[2]) AS lower, baseline[4] + 5 * (baseline[4] - baseline[2]) AS upper
FROM baselines WHERE lower - value > 1e-9 OR value - upper > 1e-9
