SELECT grain, date_trunc(grain, time AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Berlin')::DATE AS period_start,
    count(DISTINCT user_id) AS active_users,
    count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
    count(*) FILTER (service = 'message') AS messages, likes / nullif(views, 0) AS ctr
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM (${user_events}))
GROUP BY 1, 2
