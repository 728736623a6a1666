-- The detector with width 5 and length 5 on `points`, whose series are keyed by scope and metric.
WITH baselines AS (
    SELECT *, lag(value) OVER series AS previous_value,
        list_sort(list(value) FILTER (value IS NOT NULL) OVER (series ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
            AS baseline
    FROM points WINDOW series AS (PARTITION BY scope, metric ORDER BY t_15m)
),
quartiles AS (
    SELECT *, if(len(baseline) = 5, baseline[2], NULL) AS q25, if(len(baseline) = 5, baseline[4], NULL) AS q75
    FROM baselines
),
bands AS (
    SELECT *, avg(q25 - 5 * (q75 - q25)) OVER recent AS lower, avg(q75 + 5 * (q75 - q25)) OVER recent AS upper
    FROM quartiles WINDOW recent AS (PARTITION BY scope, metric ORDER BY t_15m ROWS 2 PRECEDING)
)
SELECT *, abs(1 - value / nullif(previous_value, 0)) AS deviation,
    coalesce(lower - value > 1e-9 OR value - upper > 1e-9, false) AS is_alert
FROM bands
