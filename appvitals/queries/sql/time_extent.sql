WITH log AS (SELECT *, loaded_at BETWEEN time AND time + INTERVAL 365 DAY AS sound FROM (${activity}))
SELECT service, count(*) AS row_count, count(*) FILTER (NOT sound) AS wrong_clock_rows,
    min(time) FILTER (sound) AS first_time, max(time) FILTER (sound) AS last_time, max(loaded_at) AS last_arrival,
    epoch(TIMESTAMP '2024-04-01 11:07:00' - last_arrival) AS idle_seconds
FROM log WHERE loaded_at <= TIMESTAMP '2024-04-01 11:07:00' GROUP BY 1
