WITH busy AS (
    SELECT service, t_15m, count(*) AS rows_before
    FROM (${activity}) WHERE time < TIMESTAMP '2024-04-01 11:00:00' GROUP BY ALL
)
SELECT busy.service, busy.t_15m + INTERVAL 15 MINUTE AS gap_start,
    coalesce(later.t_15m, TIMESTAMP '2024-04-01 11:00:00') AS gap_end,
    date_diff('minute', gap_start, gap_end) // 15 AS quarter_hours, busy.rows_before, later.t_15m IS NULL AS ongoing
FROM busy ASOF LEFT JOIN busy AS later ON busy.service = later.service AND busy.t_15m < later.t_15m
WHERE gap_end > gap_start
