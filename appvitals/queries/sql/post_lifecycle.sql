WITH events AS (
    SELECT *, action = 'view' AS is_view,
        count(*) FILTER (action = 'view') OVER (post ORDER BY time) AS views_so_far,
        count(*) FILTER (action = 'view') OVER post AS views,
        min(time) FILTER (action = 'view') OVER post AS first_view
    FROM (${user_events}) WHERE post_id IS NOT NULL WINDOW post AS (PARTITION BY post_id)
)
SELECT post_id, views, count(*) FILTER (action = 'like') AS likes, count(DISTINCT user_id) FILTER (is_view) AS viewers,
    likes / views AS ctr, first_view, max(time) FILTER (is_view) AS last_view,
    min(time) FILTER (is_view AND views_so_far >= views / 2) AS half_time,
    count(*) FILTER (is_view AND time < first_view + INTERVAL 24 HOUR) AS first_day_views
FROM events WHERE views > 0 GROUP BY post_id, views, first_view
