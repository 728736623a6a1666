-- Active users of the app on every date.
SELECT event_date, count(DISTINCT user_id) AS dau_total,
    count(DISTINCT user_id) FILTER (os = 'iOS') AS dau_ios,
    count(DISTINCT user_id) FILTER (os = 'Android') AS dau_drd
FROM (${activity}) GROUP BY 1
