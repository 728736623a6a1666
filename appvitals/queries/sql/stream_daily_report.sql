WITH log AS (SELECT * FROM (${activity}) WHERE time IS NOT NULL)
SELECT * FROM (${report_rows})
