WITH events AS (${user_history}),
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_date, source) AS cohort_size
    FROM (SELECT user_id, source, min(event_date) AS cohort_date FROM events GROUP BY ALL)
)
SELECT cohort_date, members.source, (event_date - cohort_date)::INT AS day_number, cohort_size,
    count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM members JOIN events USING (user_id) WHERE event_date >= cohort_date GROUP BY 1, 2, 3, 4
