-- The nine series from yesterday's midnight to the last closed quarter hour.
SELECT * FROM (${all_points}) WHERE t_15m >= TIMESTAMP '2024-03-31' AND t_15m < TIMESTAMP '2024-04-01 11:00:00'
