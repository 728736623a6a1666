WITH alerts AS (
    SELECT if(starts_with(metric, 'feed_'), 'feed', 'message') AS service, * FROM (${anomaly_backtest}) WHERE is_alert
),
starts AS (
    SELECT service, t_15m AS start_time FROM alerts
    EXCEPT
    SELECT service, t_15m + INTERVAL 15 MINUTE FROM alerts
)
SELECT alerts.service, start_time, max(t_15m) + INTERVAL 15 MINUTE AS end_time, count(*) AS alerts,
    string_agg(DISTINCT metric, ',' ORDER BY metric) AS metrics
FROM alerts ASOF JOIN starts ON alerts.service = starts.service AND t_15m >= start_time
GROUP BY 1, 2
