-- The feed digest of every complete day.
SELECT *, concat_ws(chr(10),
    'Feed report for ' || event_date,
    format('Active users: {:,}', dau),
    format('Views: {:,}', views),
    format('Likes: {:,}', likes),
    'CTR: ' || coalesce(format('{:.2f}%', ctr * 100), 'n/a')
) AS text
FROM (${feed_days})
