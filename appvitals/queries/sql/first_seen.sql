SELECT user_id, source, min(event_date) AS first_date FROM (${user_history}) GROUP BY ALL
