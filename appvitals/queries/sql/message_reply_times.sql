WITH sent AS (SELECT * FROM message_actions WHERE time IS NOT NULL AND user_id <> reciever_id),
waits AS (
    SELECT sent.time::DATE AS event_date, (epoch_us(reply.time) - epoch_us(sent.time)) / 1e6 AS wait
    FROM sent ASOF LEFT JOIN sent AS reply
        ON reply.user_id = sent.reciever_id AND reply.reciever_id = sent.user_id AND sent.time < reply.time
)
SELECT event_date, count(*) AS messages, count(*) FILTER (wait <= 86400) AS answered,
    answered / messages AS answer_rate, median(wait) FILTER (wait <= 86400) AS median_seconds
FROM waits GROUP BY 1
