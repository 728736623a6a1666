-- The nine series over the whole history.
WITH log AS (SELECT 0 AS scope, * FROM (${activity}))
SELECT * FROM (${points})
