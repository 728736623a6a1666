WITH stored AS (SELECT channel, kind, period_start, item_key FROM outbox_history)
SELECT *, count(*) AS copies, false AS added FROM stored GROUP BY ALL
UNION ALL
SELECT *, 1, true FROM (
    SELECT 'team', 'alert', t_15m, metric FROM (${anomaly_backtest}) WHERE is_alert
    EXCEPT
    SELECT * FROM stored
)
