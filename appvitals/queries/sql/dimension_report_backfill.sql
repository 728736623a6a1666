WITH log AS (SELECT * FROM (${activity}) WHERE event_date < DATE '2024-04-01'),
rebuilt AS (${report_rows})
SELECT * FROM rebuilt
UNION ALL
SELECT * FROM report_history WHERE event_date NOT IN (SELECT event_date FROM rebuilt)
