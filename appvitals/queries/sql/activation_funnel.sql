WITH first_week AS (
    SELECT *, min(time) OVER (PARTITION BY user_id) AS start_time
    FROM (${user_events}) QUALIFY time < start_time + INTERVAL 168 HOUR
),
one AS (SELECT *, min(time) FILTER (action = 'view') OVER (PARTITION BY user_id) AS view_time FROM first_week),
two AS (
    SELECT *, min(time) FILTER (action = 'like' AND time >= view_time) OVER (PARTITION BY user_id) AS like_time FROM one
)
SELECT start_time::DATE AS cohort_date, count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (view_time IS NOT NULL) AS viewed,
    count(DISTINCT user_id) FILTER (like_time IS NOT NULL) AS liked,
    count(DISTINCT user_id) FILTER (service = 'message' AND time >= like_time) AS messaged
FROM two GROUP BY 1
