-- The rows of both logs that say who acted and when.
SELECT * FROM (${activity}) WHERE user_id IS NOT NULL AND time IS NOT NULL
