-- The rows of every id in each role, and the total of the role.
SELECT role, id, count(*), (sum(count(*)) OVER (PARTITION BY role))::BIGINT FROM (
    SELECT 'feed_user' AS role, user_id AS id FROM feed_actions
    UNION ALL SELECT 'post', post_id FROM feed_actions
    UNION ALL SELECT 'sender', user_id FROM message_actions
    UNION ALL SELECT 'receiver', reciever_id FROM message_actions
) WHERE id IS NOT NULL GROUP BY 1, 2
