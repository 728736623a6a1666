-- The four trend tables on the dates that all of them have, with the newest feed date as `anchor`.
SELECT *
FROM (SELECT *, max(event_date) OVER () AS anchor FROM (${feed_trend}))
JOIN (${app_dau_trend}) USING (event_date)
JOIN (${new_users_trend}) USING (event_date)
JOIN (${messenger_trend}) USING (event_date)
