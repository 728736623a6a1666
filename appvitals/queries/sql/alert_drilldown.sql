WITH numbered AS (
    SELECT if(metric LIKE 'feed%', 'feed', 'message') AS service, t_15m, bool_or(is_alert) AS alerting,
        row_number() OVER (PARTITION BY service ORDER BY t_15m) AS number
    FROM (${anomaly_backtest}) GROUP BY 1, 2
),
events AS (
    SELECT service, number, if(service = 'message', 'messages', action || 's') AS measure,
        unnest(['gender', 'age', 'os', 'source', 'user', 'target']) AS dimension,
        unnest([gender::TEXT, age::TEXT, os, source, user_id::TEXT, coalesce(post_id, receiver_id)::TEXT]) AS value
    FROM (${activity}) JOIN numbered USING (service, t_15m)
    WHERE user_id IS NOT NULL AND (service = 'message' OR action IN ('view', 'like'))
),
counted AS (
    SELECT alert.t_15m, measure, dimension, coalesce(value, 'unknown') AS dimension_value,
        count(*) FILTER (back = 0) AS actual, count(*) FILTER (back > 0) AS before
    FROM (SELECT *, unnest(range(6)) AS back FROM numbered WHERE alerting) AS alert
    JOIN events ON events.service = alert.service AND events.number = alert.number - back
    GROUP BY ALL
)
SELECT t_15m, measure, dimension,
    row_number() OVER (
        PARTITION BY t_15m, measure, dimension ORDER BY abs(5 * actual - before) DESC, dimension_value
    )::INT AS place,
    dimension_value, actual, before / 5 AS usual, actual - before / 5 AS excess
FROM counted WHERE 5 * actual <> before QUALIFY place <= 3
