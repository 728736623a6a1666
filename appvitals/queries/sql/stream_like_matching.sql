WITH events AS (${timely_rows})
SELECT DISTINCT user_id, post_id, views.time AS view_time, likes.time AS like_time
FROM events AS views JOIN events AS likes USING (user_id, post_id)
WHERE views.action = 'view' AND likes.action = 'like'
    AND likes.time BETWEEN views.time AND views.time + INTERVAL 10 MINUTE
