-- The rows that a stream with one hour of allowed lateness keeps.
SELECT * FROM (${activity}) WHERE loaded_at BETWEEN time AND time + INTERVAL 1 HOUR
