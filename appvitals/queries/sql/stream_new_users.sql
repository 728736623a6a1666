SELECT event_date, count(DISTINCT user_id) AS new_users,
    count(*) FILTER (source = 'ads') AS new_users_ads, count(*) FILTER (source = 'organic') AS new_users_org
FROM (
    SELECT user_id, source, min(event_date) AS event_date
    FROM (${activity}) WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY 1, 2
)
GROUP BY 1
