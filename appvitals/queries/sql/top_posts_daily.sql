WITH posts AS (
    SELECT event_date, post_id, count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
        count(DISTINCT user_id) FILTER (action = 'view') AS viewers
    FROM (${user_history}) WHERE post_id IS NOT NULL GROUP BY 1, 2 HAVING views > 0
)
SELECT event_date, (row_number() OVER (own_day ORDER BY views DESC, likes DESC, post_id))::INT AS place,
    post_id, views, likes, viewers, views / sum(views) OVER own_day AS view_share
FROM posts WINDOW own_day AS (PARTITION BY event_date) QUALIFY place <= 10
