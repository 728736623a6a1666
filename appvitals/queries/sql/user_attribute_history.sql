WITH days AS (
    SELECT DISTINCT ON (user_id, event_date) user_id, event_date, gender, age, os, source
    FROM (${user_events})
    ORDER BY time DESC, gender DESC NULLS LAST, age DESC NULLS LAST, os DESC NULLS LAST, source DESC NULLS LAST
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_date)
        - row_number() OVER (PARTITION BY user_id, gender, age, os, source ORDER BY event_date) AS island
    FROM days
),
runs AS (
    SELECT user_id, gender, age, os, source, island, min(event_date) AS valid_from, count(*) AS active_days
    FROM islands GROUP BY ALL
)
SELECT user_id, (row_number() OVER own)::INT AS version, gender, age, os, source,
    valid_from, lead(valid_from) OVER own AS valid_to, active_days
FROM runs WINDOW own AS (PARTITION BY user_id ORDER BY valid_from)
