WITH events AS (${user_history}),
counts AS (
    SELECT event_date, 'views' AS measure, count(*) FILTER (action = 'view') AS value
    FROM events WHERE service = 'feed' GROUP BY event_date, user_id
    UNION ALL
    SELECT event_date, 'likes', count(*) FILTER (action = 'like')
    FROM events WHERE service = 'feed' GROUP BY event_date, user_id
    UNION ALL
    SELECT event_date, 'messages', count(*) FROM events WHERE service = 'message' GROUP BY event_date, user_id
)
SELECT event_date, measure, count(*) AS users, avg(value) AS mean_value,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
    quantile_cont(value, 0.99) AS q99, max(value) AS max_value
FROM counts GROUP BY ALL
