-- The three messenger metrics on every date.
SELECT time::DATE AS event_date, count(DISTINCT user_id) AS dau_mssg, count(user_id) AS num_mssg,
    num_mssg / nullif(dau_mssg, 0) AS mpu_mssg
FROM message_actions GROUP BY 1
