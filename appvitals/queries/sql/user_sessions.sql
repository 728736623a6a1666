WITH events AS (${user_events})
SELECT * FROM (${sessions})
