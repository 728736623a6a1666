-- With the source as a dimension, a sender counts once per combination of all four attributes.
WITH log AS (SELECT * FROM (${activity}) WHERE event_date < DATE '2024-04-01'),
facts AS (
    SELECT event_date, gender, age, os, source, (action = 'view')::INT AS views, (action = 'like')::INT AS likes
    FROM log WHERE service = 'feed'
    UNION ALL BY NAME
    SELECT * FROM (SELECT DISTINCT event_date, user_id, gender, age, os, source FROM log WHERE service = 'message')
    LEFT JOIN (SELECT DISTINCT * EXCLUDE (gender, age, os) FROM (${sender_days})) USING (event_date, user_id)
)
SELECT event_date, dimension, dimension_value,
    coalesce(sum(COLUMNS('^(views|likes|messages_.*|users_.*)$')), 0)::BIGINT AS "\1"
FROM (SELECT * FROM (${segments}) UNION ALL SELECT 'source', coalesce(source, 'unknown'), * FROM facts)
GROUP BY 1, 2, 3
