WITH per_user AS (
    SELECT event_date, user_id, count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
    FROM (${user_history}) WHERE action IN ('view', 'like') GROUP BY ALL
),
days AS (
    SELECT event_date, count(*) AS users, sum(views) AS all_views, sum(likes) / sum(views) AS ctr
    FROM per_user GROUP BY 1 HAVING all_views > 0
)
SELECT event_date, users, ctr,
    sqrt(sum((likes - ctr * views) ** 2) * users / nullif(users - 1, 0)) / all_views AS std_error,
    ctr - 1.96 * std_error AS ctr_low, ctr + 1.96 * std_error AS ctr_high
FROM days JOIN per_user USING (event_date) GROUP BY event_date, users, ctr, all_views
