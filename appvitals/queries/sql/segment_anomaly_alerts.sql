WITH facts AS (SELECT * FROM (${activity}) WHERE service = 'feed' AND user_id IS NOT NULL AND time IS NOT NULL),
points AS (
    SELECT * FROM (
        SELECT [dimension, dimension_value] AS scope, t_15m, count(DISTINCT user_id)::DOUBLE AS feed_dau,
            (count(*) FILTER (action = 'view'))::DOUBLE AS feed_views,
            (count(*) FILTER (action = 'like'))::DOUBLE AS feed_likes
        FROM (${segments}) GROUP BY ALL
    ) UNPIVOT (value FOR metric IN (feed_dau, feed_views, feed_likes))
)
SELECT scope[1] AS dimension, scope[2] AS dimension_value, metric, t_15m, value, lower, upper
FROM (${verdicts}) WHERE is_alert
