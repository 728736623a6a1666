-- The hourly counts of the week that is forecast.
SELECT metric, hour_start, count(user_id) AS actual
FROM (
    SELECT unnest(['views', 'likes', 'messages']) AS metric, range AS hour_start
    FROM range(TIMESTAMP '2024-03-25', TIMESTAMP '2024-04-01', INTERVAL 1 HOUR)
)
LEFT JOIN (${user_events})
    ON date_trunc('hour', time) = hour_start AND if(service = 'message', service, action) || 's' = metric
GROUP BY 1, 2
