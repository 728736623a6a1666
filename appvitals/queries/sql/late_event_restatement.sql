WITH history AS (SELECT * FROM (${activity}) WHERE event_date < DATE '2024-04-01'),
settled AS (WITH log AS (SELECT * FROM history) SELECT * FROM (${report_rows})),
at_midnight AS (
    WITH log AS (SELECT * FROM history WHERE loaded_at <= event_date + INTERVAL 1 DAY)
    SELECT * FROM (${report_rows})
)
SELECT settled.*,
    settled.views - coalesce(at_midnight.views, 0) AS added_views,
    settled.likes - coalesce(at_midnight.likes, 0) AS added_likes,
    settled.messages_received - coalesce(at_midnight.messages_received, 0) AS added_messages_received,
    settled.messages_sent - coalesce(at_midnight.messages_sent, 0) AS added_messages_sent,
    settled.users_received - coalesce(at_midnight.users_received, 0) AS added_users_received,
    settled.users_sent - coalesce(at_midnight.users_sent, 0) AS added_users_sent
FROM settled LEFT JOIN at_midnight USING (event_date, dimension, dimension_value)
WHERE added_views <> 0 OR added_likes <> 0 OR added_messages_received <> 0 OR added_messages_sent <> 0
    OR added_users_received <> 0 OR added_users_sent <> 0
