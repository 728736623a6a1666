SELECT event_date, dimension, dimension_value, views::BIGINT AS views, likes::BIGINT AS likes,
    messages_received::BIGINT AS messages_received, messages_sent::BIGINT AS messages_sent,
    users_received::BIGINT AS users_received, users_sent::BIGINT AS users_sent,
    count(*) OVER slice AS copies,
    count(DISTINCT (views, likes, messages_received, messages_sent, users_received, users_sent)) OVER slice
        AS versions
FROM report_history
WINDOW slice AS (PARTITION BY event_date, dimension, dimension_value)
QUALIFY row_number() OVER (
    slice ORDER BY (views, likes, messages_received, messages_sent, users_received, users_sent) DESC
) = 1
