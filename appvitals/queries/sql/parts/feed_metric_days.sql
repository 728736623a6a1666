-- The seven feed metrics on every date.
SELECT time::DATE AS event_date, count(DISTINCT user_id) AS dau_feed,
    count(user_id) FILTER (action = 'like') AS likes_feed, count(user_id) FILTER (action = 'view') AS views_feed,
    count(user_id) FILTER (action IN ('view', 'like')) AS events_feed,
    likes_feed / nullif(views_feed, 0) AS ctr_feed, likes_feed / nullif(dau_feed, 0) AS lpu_feed,
    count(DISTINCT post_id) AS posts_feed
FROM feed_actions GROUP BY 1
