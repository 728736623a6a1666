WITH fields AS (
    SELECT line_id, json_type(line) AS shape, line ->> '$.time' AS time, line ->> '$.user_id' AS user_id,
        coalesce(line ->> '$.receiver_id', line ->> '$.reciever_id') AS receiver_id,
        line ->> '$.gender' AS gender, line ->> '$.age' AS age, line ->> '$.os' AS os, line ->> '$.source' AS source
    FROM (SELECT line_id, if(json_valid(raw_line), raw_line, NULL)::JSON AS line FROM message_export)
),
checked AS (
    SELECT *, CASE
        WHEN shape IS DISTINCT FROM 'OBJECT' THEN 'bad_shape'
        WHEN time IS NULL OR starts_with(time, '0000') OR length(time) <> 19
            OR strftime(try_strptime(time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM time
            THEN 'bad_time'
        WHEN NOT regexp_full_match(user_id, '-?[0-9]+')
            OR (user_id IS NOT NULL AND TRY_CAST(user_id AS BIGINT) IS NULL)
            OR NOT regexp_full_match(receiver_id, '-?[0-9]+')
            OR (receiver_id IS NOT NULL AND TRY_CAST(receiver_id AS BIGINT) IS NULL)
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
    if(status = 'ok', TRY_CAST(receiver_id AS BIGINT), NULL) AS receiver_id,
    if(status = 'ok', TRY_CAST(gender AS INT), NULL) AS gender,
    if(status = 'ok', TRY_CAST(age AS INT), NULL) AS age,
    if(status = 'ok', os, NULL) AS os,
    if(status = 'ok', source, NULL) AS source
FROM checked
