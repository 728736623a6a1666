-- The dimension report of `log`.
WITH facts AS (
    SELECT event_date, gender, age, os, (action = 'view')::INT AS views, (action = 'like')::INT AS likes
    FROM log WHERE service = 'feed'
    UNION ALL BY NAME
    SELECT * FROM (${sender_days})
)
SELECT event_date, dimension, dimension_value,
    coalesce(sum(views), 0)::BIGINT AS views,
    coalesce(sum(likes), 0)::BIGINT AS likes,
    coalesce(sum(messages_received), 0)::BIGINT AS messages_received,
    coalesce(sum(messages_sent), 0)::BIGINT AS messages_sent,
    coalesce(sum(users_received), 0)::BIGINT AS users_received,
    coalesce(sum(users_sent), 0)::BIGINT AS users_sent
FROM (${segments})
GROUP BY event_date, dimension, dimension_value
