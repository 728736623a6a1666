WITH wide AS (
    SELECT event_date, COLUMNS(* EXCLUDE (event_date))::DOUBLE
    FROM (${app_days}) FULL JOIN (${stream_new_users}) USING (event_date)
    FULL JOIN (${feed_metric_days}) USING (event_date) FULL JOIN (${messenger_days}) USING (event_date)
    WHERE event_date < DATE '2024-04-01'
),
daily AS (
    -- A null is kept only where it is an undefined ratio of a service that has rows that day.
    SELECT event_date, metric, value
    FROM (SELECT *, dau_feed >= 0 AS has_feed, dau_mssg >= 0 AS has_messages FROM wide)
        UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (event_date, has_feed, has_messages))))
    WHERE value IS NOT NULL OR (has_feed AND metric LIKE '%_feed') OR (has_messages AND metric LIKE '%_mssg')
)
SELECT today.*, today.value / nullif(day_ago.value, 0) - 1 AS to_day_ago,
    today.value / nullif(week_ago.value, 0) - 1 AS to_week_ago,
    today.value / nullif(month_ago.value, 0) - 1 AS to_month_ago
FROM daily AS today
LEFT JOIN daily AS day_ago ON day_ago.metric = today.metric AND day_ago.event_date = today.event_date - 1
LEFT JOIN daily AS week_ago ON week_ago.metric = today.metric AND week_ago.event_date = today.event_date - 7
LEFT JOIN daily AS month_ago ON month_ago.metric = today.metric AND month_ago.event_date = today.event_date - 30
