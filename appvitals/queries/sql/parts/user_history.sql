-- The rows of both logs that have a user, for all complete days.
SELECT * FROM (${activity}) WHERE user_id IS NOT NULL AND event_date < DATE '2024-04-01'
