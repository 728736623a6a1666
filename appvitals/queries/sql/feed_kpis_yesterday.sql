SELECT * FROM (${feed_days}) WHERE event_date = DATE '2024-03-31'
