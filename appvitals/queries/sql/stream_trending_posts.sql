WITH kept AS (SELECT * FROM (${timely_rows}) WHERE action = 'view' AND user_id IS NOT NULL AND post_id IS NOT NULL),
counts AS (
    SELECT window_end, post_id, count(*) AS views
    FROM (SELECT post_id, t_15m + to_minutes(unnest([15, 30, 45, 60])) AS window_end FROM kept)
    WHERE window_end + INTERVAL 1 HOUR <= (SELECT max(time) FROM kept) GROUP BY ALL
)
SELECT window_end, (row_number() OVER (PARTITION BY window_end ORDER BY views DESC, post_id))::INT AS place,
    post_id, views
FROM counts QUALIFY place <= 5
