SELECT t_15m, t_15m::DATE AS t_date, strftime(t_15m, '%H:%M') AS t_hm,
    (max(value) FILTER (metric = 'feed_dau'))::BIGINT AS feed_dau,
    (max(value) FILTER (metric = 'feed_views'))::BIGINT AS feed_views,
    (max(value) FILTER (metric = 'feed_likes'))::BIGINT AS feed_likes,
    max(value) FILTER (metric = 'feed_ctr') AS feed_ctr,
    max(value) FILTER (metric = 'feed_lpu') AS feed_lpu,
    max(value) FILTER (metric = 'feed_vpu') AS feed_vpu
FROM (${recent_points}) WHERE starts_with(metric, 'feed_') GROUP BY t_15m ORDER BY t_15m
