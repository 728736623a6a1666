WITH weeks AS (
    SELECT *, min(week) OVER (PARTITION BY user_id) AS first_week
    FROM (SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS week FROM (${user_history}))
)
SELECT coalesce(own.week, earlier.week + 7) AS week_start, count(own.user_id) AS active_users,
    count(*) FILTER (own.week = own.first_week) AS new_users,
    count(*) FILTER (own.user_id = earlier.user_id) AS retained_users,
    count(*) FILTER (own.week > own.first_week AND earlier.user_id IS NULL) AS returned_users,
    count(*) FILTER (own.user_id IS NULL) AS gone_users
FROM weeks AS own FULL JOIN weeks AS earlier ON own.user_id = earlier.user_id AND own.week = earlier.week + 7
GROUP BY 1 HAVING week_start < DATE '2024-04-01'
