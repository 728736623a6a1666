-- The users whose churn is predicted, and whether they stayed away.
SELECT user_id,
    count(DISTINCT event_date) FILTER (event_date BETWEEN '2024-03-11' AND '2024-03-24') AS active_days,
    NOT bool_or(event_date BETWEEN '2024-03-25' AND '2024-03-31') AS churned
FROM (${user_events}) GROUP BY 1 HAVING active_days > 0
