WITH log AS (SELECT * FROM (${activity}) WHERE event_date < DATE '2024-04-01'),
audiences AS (
    SELECT event_date, count(DISTINCT user_id) AS everyone,
        count(DISTINCT user_id) FILTER (service = 'feed') AS readers,
        count(DISTINCT user_id) FILTER (service = 'message') AS senders
    FROM log GROUP BY 1
),
unreported AS (
    SELECT event_date, count(DISTINCT receiver_id) AS receivers, count(receiver_id) AS messages
    FROM log AS received
    WHERE NOT EXISTS (
        SELECT 1 FROM log AS sent
        WHERE sent.service = 'message' AND sent.event_date = received.event_date AND sent.user_id = received.receiver_id
    )
    GROUP BY 1
)
SELECT event_date, everyone - senders AS feed_only, everyone - readers AS messenger_only,
    readers + senders - everyone AS both_services,
    coalesce(receivers, 0) AS receive_only, coalesce(messages, 0) AS unreported_messages
FROM audiences LEFT JOIN unreported USING (event_date)
