WITH fields AS (
    SELECT line_id, len(parts) AS size, parts[1] AS time, parts[2] AS user_id, parts[3] AS post_id,
        parts[4] AS action, parts[5] AS gender, parts[6] AS age, parts[7] AS os, parts[8] AS source
    FROM (SELECT line_id, [nullif(part, '\N') FOR part IN string_split(raw_line, chr(9))] AS parts FROM feed_export)
),
checked AS (
    SELECT *, CASE
        WHEN size IS DISTINCT FROM 8 THEN 'bad_shape'
        WHEN time = 'time' THEN 'header'
        WHEN time IS NULL OR starts_with(time, '0000') OR length(time) <> 19
            OR strftime(try_strptime(time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM time
            THEN 'bad_time'
        WHEN NOT regexp_full_match(user_id, '-?[0-9]+')
            OR (user_id IS NOT NULL AND TRY_CAST(user_id AS BIGINT) IS NULL)
            OR NOT regexp_full_match(post_id, '-?[0-9]+')
            OR (post_id IS NOT NULL AND TRY_CAST(post_id AS BIGINT) IS NULL)
            OR NOT regexp_full_match(gender, '-?[0-9]+')
            OR (gender IS NOT NULL AND TRY_CAST(gender AS INT) IS NULL)
            OR NOT regexp_full_match(age, '-?[0-9]+')
            OR (age IS NOT NULL AND TRY_CAST(age AS INT) IS NULL)
            THEN 'bad_number'
        ELSE 'ok'
    END AS status
    FROM fields
)
SELECT line_id, status,
    if(status = 'ok', TRY_CAST(time AS TIMESTAMP), NULL) AS time,
    if(status = 'ok', TRY_CAST(user_id AS BIGINT), NULL) AS user_id,
    if(status = 'ok', TRY_CAST(post_id AS BIGINT), NULL) AS post_id,
    if(status = 'ok', action, NULL) AS action,
    if(status = 'ok', TRY_CAST(gender AS INT), NULL) AS gender,
    if(status = 'ok', TRY_CAST(age AS INT), NULL) AS age,
    if(status = 'ok', os, NULL) AS os,
    if(status = 'ok', source, NULL) AS source
FROM checked
