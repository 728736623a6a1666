-- The showings whose likes are predicted, and whether they were liked.
SELECT user_id, post_id, min(time) FILTER (action = 'view') AS view_time,
    count(*) FILTER (action = 'like') > 0 AS liked
FROM (${user_events}) WHERE post_id IS NOT NULL GROUP BY 1, 2
HAVING view_time::DATE BETWEEN '2024-03-25' AND '2024-03-31'
