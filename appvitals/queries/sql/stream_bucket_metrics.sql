WITH log AS (
    SELECT 0 AS scope, * FROM (${timely_rows})
    QUALIFY t_15m + INTERVAL 75 MINUTE <= max(time) OVER (PARTITION BY service)
)
SELECT metric, t_15m, value FROM (${points})
