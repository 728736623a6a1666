WITH events AS (
    SELECT event_date, t_15m AS seen_at, user_id, count(*) FILTER (action = 'view') AS views
    FROM (${user_events}) WHERE service = 'feed' AND time < TIMESTAMP '2024-04-01 11:00:00' GROUP BY ALL
),
grid AS (
    SELECT event_date, unnest(range(event_date, event_date + INTERVAL 1 DAY, INTERVAL 15 MINUTE)) AS t_15m
    FROM (SELECT DISTINCT event_date FROM events)
),
pace AS (
    SELECT t_15m, count(DISTINCT user_id) AS users_so_far, coalesce(sum(views), 0)::BIGINT AS views_so_far
    FROM grid LEFT JOIN events ON grid.event_date = events.event_date AND seen_at <= t_15m
    WHERE t_15m < TIMESTAMP '2024-04-01 11:00:00' GROUP BY 1
)
SELECT pace.*, pace.users_so_far / nullif(earlier.users_so_far, 0) - 1 AS to_users_week_ago,
    pace.views_so_far / nullif(earlier.views_so_far, 0) - 1 AS to_views_week_ago
FROM pace LEFT JOIN pace AS earlier ON earlier.t_15m = pace.t_15m - INTERVAL 7 DAY
