SELECT service, loaded_at::DATE AS load_date, count(*) AS row_count,
    count(*) - count(time) AS no_time,
    count(*) - count(user_id) AS no_user,
    count(*) - count(post_id) - count(receiver_id) AS no_target,
    count(*) FILTER (service = 'feed') - count(*) FILTER (action IN ('view', 'like')) AS odd_action,
    count(*) - count(*) FILTER (os IN ('iOS', 'Android')) AS odd_os,
    count(*) - count(*) FILTER (source IN ('ads', 'organic')) AS odd_source,
    count(*) FILTER (loaded_at > time + INTERVAL 15 MINUTE) AS late_rows,
    count(*) FILTER (time > loaded_at) AS future_rows,
    count(*) - count(DISTINCT (time, user_id, post_id, receiver_id, action, gender, age, os, source)) AS repeated_rows
FROM (${activity}) GROUP BY 1, 2
