-- Brute force: every row is handed to every check that could see it.
WITH offered AS (
    SELECT service, time, t_15m, user_id, action, loaded_at,
        unnest(range(t_15m + INTERVAL 15 MINUTE, event_date + INTERVAL 2 DAY, INTERVAL 15 MINUTE)) AS scope
    FROM (${activity})
),
log AS (SELECT * FROM offered WHERE loaded_at <= scope AND scope <= TIMESTAMP '2024-04-01 11:00:00'),
points AS (${points})
SELECT scope AS run_time, metric, t_15m, value, lower, upper
FROM (${verdicts}) QUALIFY t_15m = max(t_15m) OVER (PARTITION BY scope, metric) AND is_alert
