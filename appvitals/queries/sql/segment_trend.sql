WITH facts AS (${user_history}),
daily AS (
    SELECT event_date, dimension, dimension_value, count(DISTINCT user_id) AS dau
    FROM (SELECT * FROM (${segments}) UNION ALL SELECT 'source', coalesce(source, 'unknown'), * FROM facts)
    GROUP BY ALL
)
SELECT *,
    dau / max(dau) OVER (segment RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) - 1
        AS to_dau_day_ago,
    dau / max(dau) OVER (segment RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING) - 1
        AS to_dau_week_ago,
    dau / max(dau) OVER (segment RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 30 DAY PRECEDING) - 1
        AS to_dau_month_ago
FROM daily WINDOW segment AS (PARTITION BY dimension, dimension_value ORDER BY event_date)
