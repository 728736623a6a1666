-- Daily, seven-day and thirty-day users of every segment, counted exactly.
WITH facts AS (${user_history}),
visits AS (SELECT DISTINCT event_date AS visit_date, dimension, dimension_value, user_id FROM (${segments}))
SELECT event_date, dimension, dimension_value, count(DISTINCT user_id) FILTER (visit_date = event_date),
    count(DISTINCT user_id) FILTER (visit_date > event_date - 7), count(DISTINCT user_id)
FROM (SELECT DISTINCT visit_date AS event_date, dimension, dimension_value FROM visits)
JOIN visits USING (dimension, dimension_value)
WHERE visit_date BETWEEN event_date - 29 AND event_date GROUP BY 1, 2, 3
