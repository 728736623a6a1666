WITH log AS (SELECT * FROM (${activity}) WHERE event_date = DATE '2024-03-31')
SELECT * FROM (${report_rows})
