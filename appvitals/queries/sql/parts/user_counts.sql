-- The counts by which users are segmented.
SELECT user_id, count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
    count(*) FILTER (service = 'message') AS messages, count(DISTINCT event_date) AS active_days
FROM (${user_events}) GROUP BY 1
