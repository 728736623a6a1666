-- The nine quarter-hour series of `log`, apart for each value of its column `scope`.
WITH counts AS (
    SELECT scope, service, t_15m,
        count(DISTINCT user_id)::DOUBLE AS users,
        (count(user_id) FILTER (action = 'view'))::DOUBLE AS views,
        (count(user_id) FILTER (action = 'like'))::DOUBLE AS likes,
        count(user_id)::DOUBLE AS events
    FROM log WHERE time IS NOT NULL GROUP BY ALL
),
feed AS (
    SELECT scope, t_15m, users AS feed_dau, views AS feed_views, likes AS feed_likes,
        round_even(likes / nullif(views, 0) * 10000, 0) / 10000 AS feed_ctr,
        round_even(likes / nullif(users, 0) * 100, 0) / 100 AS feed_lpu,
        round_even(views / nullif(users, 0) * 100, 0) / 100 AS feed_vpu
    FROM counts WHERE service = 'feed'
),
messenger AS (
    SELECT scope, t_15m, users AS mssg_dau, events AS mssg_messages,
        round_even(events / nullif(users, 0) * 100, 0) / 100 AS mssg_mpu
    FROM counts WHERE service = 'message'
)
SELECT * FROM feed
    UNPIVOT INCLUDE NULLS (value FOR metric IN (feed_dau, feed_views, feed_likes, feed_ctr, feed_lpu, feed_vpu))
UNION ALL
SELECT * FROM messenger UNPIVOT INCLUDE NULLS (value FOR metric IN (mssg_dau, mssg_messages, mssg_mpu))
