SELECT event_date, service, count(*) AS row_count, count(DISTINCT user_id) AS users,
    count(DISTINCT post_id) AS posts, count(DISTINCT receiver_id) AS receivers,
    min(time) AS first_time, max(time) AS last_time
FROM (${activity}) GROUP BY ALL
