WITH visits AS (SELECT DISTINCT event_date AS visit_date, user_id FROM (${user_history}))
SELECT event_date, count(DISTINCT user_id) FILTER (visit_date = event_date) AS dau,
    count(DISTINCT user_id) FILTER (visit_date > event_date - 7) AS wau,
    count(DISTINCT user_id) AS mau, dau / mau AS stickiness
FROM (SELECT DISTINCT visit_date AS event_date FROM visits)
JOIN visits ON visit_date BETWEEN event_date - 29 AND event_date
GROUP BY 1
