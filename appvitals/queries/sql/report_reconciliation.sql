WITH expected AS (SELECT * FROM (${stream_daily_report}) WHERE event_date < DATE '2024-04-01')
SELECT event_date, count(*) FILTER (side = 'stored') AS stored_rows,
    count(*) FILTER (side = 'expected') AS expected_rows, count(*) FILTER (side = 'both') AS matching_rows,
    CASE
        WHEN stored_rows = 0 THEN 'missing'
        WHEN expected_rows = 0 THEN 'no_logs'
        WHEN stored_rows = matching_rows AND expected_rows = matching_rows THEN 'current'
        ELSE 'stale'
    END AS status
FROM (
    SELECT event_date, 'stored' AS side FROM report_history
    UNION ALL SELECT event_date, 'expected' FROM expected
    UNION ALL SELECT event_date, 'both' FROM (SELECT * FROM expected INTERSECT SELECT * FROM report_history)
)
GROUP BY 1
