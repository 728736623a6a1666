WITH edges AS (
    SELECT event_date, user_id AS sender_id, receiver_id, count(*) AS messages
    FROM (${user_events}) WHERE receiver_id IS NOT NULL GROUP BY ALL
)
SELECT *, event_date = min(event_date) OVER (PARTITION BY sender_id, receiver_id) AS is_new,
    EXISTS (
        SELECT 1 FROM edges AS back
        WHERE back.event_date = edges.event_date AND back.sender_id = edges.receiver_id
            AND back.receiver_id = edges.sender_id
    ) AS is_mutual
FROM edges
