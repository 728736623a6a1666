-- The visits in `events`.
WITH gaps AS (
    SELECT *, time > lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE AS after_pause FROM events
)
SELECT user_id, min(time) AS start_time, max(time) AS end_time, count(*) AS row_count,
    count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
    count(*) FILTER (service = 'message') AS messages
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY time) AS visit FROM gaps)
GROUP BY user_id, visit
