-- The four feed metrics of every complete day.
SELECT time::DATE AS event_date, count(DISTINCT user_id) AS dau,
    count(user_id) FILTER (action = 'view') AS views, count(user_id) FILTER (action = 'like') AS likes,
    likes / nullif(views, 0) AS ctr
FROM feed_actions WHERE time < TIMESTAMP '2024-04-01' GROUP BY 1
