-- Each post's views, viewers and likers, counted exactly.
SELECT post_id, count(*) FILTER (action = 'view'),
    count(DISTINCT user_id) FILTER (action = 'view'), count(DISTINCT user_id) FILTER (action = 'like')
FROM feed_actions WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND action IN ('view', 'like') GROUP BY 1
