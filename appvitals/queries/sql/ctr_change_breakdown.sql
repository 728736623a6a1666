WITH facts AS (SELECT * FROM (${user_history}) WHERE action IN ('view', 'like')),
days AS (SELECT event_date, count(*) AS all_views FROM facts WHERE action = 'view' GROUP BY 1),
shares AS (
    SELECT event_date, dimension, dimension_value,
        count(*) FILTER (action = 'view') / all_views AS share,
        count(*) FILTER (action = 'like') / all_views AS contribution
    FROM (${segments}) JOIN days USING (event_date) GROUP BY 1, 2, 3, all_views
)
SELECT event_date, dimension, dimension_value,
    coalesce(own.contribution, 0) - coalesce(earlier.contribution, 0) AS total_effect,
    coalesce((coalesce(own.share, 0) - earlier.share) * earlier.contribution / nullif(earlier.share, 0), 0)
        AS mix_effect,
    total_effect - mix_effect AS rate_effect
FROM shares AS own
FULL JOIN (SELECT * REPLACE (event_date + 1 AS event_date) FROM shares) AS earlier
    USING (event_date, dimension, dimension_value)
WHERE event_date IN (SELECT event_date FROM days INTERSECT SELECT event_date + 1 FROM days)
