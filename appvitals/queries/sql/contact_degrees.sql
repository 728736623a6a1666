WITH outbox AS (
    SELECT user_id AS id, count(*) AS messages, count(DISTINCT reciever_id) AS users FROM message_actions GROUP BY 1
),
inbox AS (
    SELECT reciever_id AS id, count(*) AS messages, count(DISTINCT user_id) AS users FROM message_actions GROUP BY 1
),
mutual AS (
    SELECT user_id AS id, count(*) AS users
    FROM (SELECT user_id, reciever_id FROM message_actions INTERSECT SELECT reciever_id, user_id FROM message_actions)
    WHERE user_id <> reciever_id GROUP BY 1
)
SELECT id AS user_id, coalesce(outbox.messages, 0) AS messages_sent, coalesce(inbox.messages, 0) AS messages_received,
    coalesce(outbox.users, 0) AS users_sent, coalesce(inbox.users, 0) AS users_received,
    coalesce(mutual.users, 0) AS mutual_contacts
FROM outbox FULL JOIN inbox USING (id) LEFT JOIN mutual USING (id) WHERE id IS NOT NULL
