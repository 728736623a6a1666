SELECT time::DATE AS event_date, user_id, os, gender, age,
    count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
FROM feed_actions WHERE time < TIMESTAMP '2024-04-01' GROUP BY ALL
