WITH points AS (
    SELECT user_id AS scope, 'messages' AS metric, time::DATE AS t_15m, count(*)::DOUBLE AS value,
        count(DISTINCT reciever_id) AS receivers
    FROM message_actions WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL
)
SELECT scope AS user_id, t_15m AS event_date, value::BIGINT AS messages, receivers, upper
FROM (${verdicts}) WHERE value - upper > 1e-9
