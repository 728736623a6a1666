SELECT coalesce(f.event_date, m.event_date) AS event_date, coalesce(f.user_id, m.user_id) AS user_id,
    coalesce(f.gender, m.gender) AS gender, coalesce(f.age, m.age) AS age, coalesce(f.os, m.os) AS os,
    coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
    coalesce(messages_received, 0) AS messages_received, coalesce(messages_sent, 0) AS messages_sent,
    coalesce(users_received, 0) AS users_received, coalesce(users_sent, 0) AS users_sent
FROM (${feed_user_daily}) AS f
FULL JOIN (${message_user_daily}) AS m
    ON f.event_date = m.event_date AND f.user_id IS NOT DISTINCT FROM m.user_id
    AND f.gender IS NOT DISTINCT FROM m.gender AND f.age IS NOT DISTINCT FROM m.age
    AND f.os IS NOT DISTINCT FROM m.os
