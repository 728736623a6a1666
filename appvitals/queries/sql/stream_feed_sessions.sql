WITH events AS (SELECT * FROM (${timely_rows}) WHERE service = 'feed' AND user_id IS NOT NULL)
SELECT * EXCLUDE (messages) FROM (${sessions}) WHERE end_time + INTERVAL 90 MINUTE < (SELECT max(time) FROM events)
