SELECT user_id, gender, age, os, source, min(time) OVER own AS first_time, time AS last_time,
    count(*) FILTER (service = 'feed') OVER own AS feed_rows,
    count(*) FILTER (service = 'message') OVER own AS messages_sent
FROM (${user_events})
WINDOW own AS (PARTITION BY user_id)
QUALIFY row_number() OVER (
    own ORDER BY time DESC, gender DESC NULLS LAST, age DESC NULLS LAST, os DESC NULLS LAST, source DESC NULLS LAST
) = 1
