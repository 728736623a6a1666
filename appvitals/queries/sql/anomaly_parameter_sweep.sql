WITH settings AS (
    SELECT *, unnest([4, 5, 8, 12]) AS n FROM (SELECT *, unnest([1.5, 3, 5]::DOUBLE[]) AS a FROM (${all_points}))
),
quartiles AS (
    SELECT *, if(count(value) OVER baseline = n, quantile_cont(value, [0.25, 0.75]) OVER baseline, NULL) AS q
    FROM settings
    WINDOW baseline AS (PARTITION BY metric, a, n ORDER BY t_15m ROWS BETWEEN n PRECEDING AND 1 PRECEDING)
),
bands AS (
    SELECT *, avg(q[1] - a * (q[2] - q[1])) OVER recent AS lower, avg(q[2] + a * (q[2] - q[1])) OVER recent AS upper
    FROM quartiles WINDOW recent AS (PARTITION BY metric, a, n ORDER BY t_15m ROWS (n // 2) PRECEDING)
)
SELECT metric, a, n, count(value + lower) AS judged,
    count(*) FILTER (lower - value > 1e-9) AS low_alerts, count(*) FILTER (value - upper > 1e-9) AS high_alerts
FROM bands GROUP BY ALL
