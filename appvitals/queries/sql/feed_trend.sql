WITH daily AS (${feed_metric_days})
SELECT today.*,
    (today.dau_feed - day_ago.dau_feed) / nullif(day_ago.dau_feed, 0) AS to_dau_feed_day_ago,
    (today.dau_feed - week_ago.dau_feed) / nullif(week_ago.dau_feed, 0) AS to_dau_feed_week_ago,
    (today.dau_feed - month_ago.dau_feed) / nullif(month_ago.dau_feed, 0) AS to_dau_feed_month_ago,
    (today.ctr_feed - day_ago.ctr_feed) / nullif(day_ago.ctr_feed, 0) AS to_ctr_feed_day_ago,
    (today.ctr_feed - week_ago.ctr_feed) / nullif(week_ago.ctr_feed, 0) AS to_ctr_feed_week_ago,
    (today.ctr_feed - month_ago.ctr_feed) / nullif(month_ago.ctr_feed, 0) AS to_ctr_feed_month_ago,
    (today.lpu_feed - day_ago.lpu_feed) / nullif(day_ago.lpu_feed, 0) AS to_lpu_feed_day_ago,
    (today.lpu_feed - week_ago.lpu_feed) / nullif(week_ago.lpu_feed, 0) AS to_lpu_feed_week_ago,
    (today.lpu_feed - month_ago.lpu_feed) / nullif(month_ago.lpu_feed, 0) AS to_lpu_feed_month_ago,
    (today.likes_feed - day_ago.likes_feed) / nullif(day_ago.likes_feed, 0) AS to_likes_feed_day_ago,
    (today.likes_feed - week_ago.likes_feed) / nullif(week_ago.likes_feed, 0) AS to_likes_feed_week_ago,
    (today.likes_feed - month_ago.likes_feed) / nullif(month_ago.likes_feed, 0) AS to_likes_feed_month_ago,
    (today.views_feed - day_ago.views_feed) / nullif(day_ago.views_feed, 0) AS to_views_feed_day_ago,
    (today.views_feed - week_ago.views_feed) / nullif(week_ago.views_feed, 0) AS to_views_feed_week_ago,
    (today.views_feed - month_ago.views_feed) / nullif(month_ago.views_feed, 0) AS to_views_feed_month_ago,
    (today.events_feed - day_ago.events_feed) / nullif(day_ago.events_feed, 0) AS to_events_feed_day_ago,
    (today.events_feed - week_ago.events_feed) / nullif(week_ago.events_feed, 0) AS to_events_feed_week_ago,
    (today.events_feed - month_ago.events_feed) / nullif(month_ago.events_feed, 0) AS to_events_feed_month_ago,
    (today.posts_feed - day_ago.posts_feed) / nullif(day_ago.posts_feed, 0) AS to_posts_feed_day_ago,
    (today.posts_feed - week_ago.posts_feed) / nullif(week_ago.posts_feed, 0) AS to_posts_feed_week_ago,
    (today.posts_feed - month_ago.posts_feed) / nullif(month_ago.posts_feed, 0) AS to_posts_feed_month_ago
FROM daily AS today
LEFT JOIN daily AS day_ago ON day_ago.event_date = today.event_date - 1
LEFT JOIN daily AS week_ago ON week_ago.event_date = today.event_date - 7
LEFT JOIN daily AS month_ago ON month_ago.event_date = today.event_date - 30
WHERE today.event_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
