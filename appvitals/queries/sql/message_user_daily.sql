WITH log AS (SELECT * FROM (${activity}) WHERE event_date < DATE '2024-04-01')
SELECT * FROM (${sender_days})
