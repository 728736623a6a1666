-- Both logs as one.
SELECT *, time::DATE AS event_date, time_bucket(INTERVAL 15 MINUTE, time) AS t_15m
FROM (
    SELECT 'feed' AS service, * FROM feed_actions
    UNION ALL BY NAME
    SELECT 'message' AS service, * RENAME (reciever_id AS receiver_id) FROM message_actions
)
