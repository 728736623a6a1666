-- The messenger counters of each sender and attribute combination in `log`.
WITH sent AS (SELECT * FROM log WHERE service = 'message'),
outbox AS (
    SELECT event_date, user_id, count(*) AS messages, count(DISTINCT receiver_id) AS users FROM sent GROUP BY ALL
),
inbox AS (
    SELECT event_date, receiver_id, count(*) AS messages, count(DISTINCT user_id) AS users FROM sent GROUP BY ALL
)
SELECT senders.*,
    coalesce(inbox.messages, 0) AS messages_received, coalesce(outbox.messages, 0) AS messages_sent,
    coalesce(inbox.users, 0) AS users_received, coalesce(outbox.users, 0) AS users_sent
FROM (SELECT DISTINCT event_date, user_id, gender, age, os FROM sent) AS senders
LEFT JOIN outbox ON outbox.event_date = senders.event_date AND outbox.user_id = senders.user_id
LEFT JOIN inbox ON inbox.event_date = senders.event_date AND inbox.receiver_id = senders.user_id
