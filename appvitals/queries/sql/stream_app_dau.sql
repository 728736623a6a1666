SELECT event_date, count(DISTINCT user_id) AS dau_total,
    count(DISTINCT user_id) FILTER (os = 'iOS') AS dau_ios,
    count(DISTINCT user_id) FILTER (os = 'Android') AS dau_drd
FROM (${activity}) WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY 1
