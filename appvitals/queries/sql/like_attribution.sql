WITH moments AS (SELECT DISTINCT user_id, post_id, action, time FROM (${user_events}) WHERE post_id IS NOT NULL)
SELECT likes.user_id, likes.post_id, likes.time AS like_time, max(views.time) AS view_time,
    (epoch_us(likes.time) - epoch_us(max(views.time))) / 1e6 AS delay_seconds, count(views.time) AS prior_views
FROM moments AS likes
LEFT JOIN (SELECT * FROM moments WHERE action = 'view') AS views
    ON views.user_id = likes.user_id AND views.post_id = likes.post_id AND views.time <= likes.time
WHERE likes.action = 'like' GROUP BY 1, 2, 3
