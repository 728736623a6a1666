WITH daily AS (${stream_new_users})
SELECT today.*,
    (today.new_users - day_ago.new_users) / nullif(day_ago.new_users, 0) AS to_users_total_day_ago,
    (today.new_users - week_ago.new_users) / nullif(week_ago.new_users, 0) AS to_users_total_week_ago,
    (today.new_users - month_ago.new_users) / nullif(month_ago.new_users, 0) AS to_users_total_month_ago,
    (today.new_users_ads - day_ago.new_users_ads) / nullif(day_ago.new_users_ads, 0) AS to_users_ads_day_ago,
    (today.new_users_ads - week_ago.new_users_ads) / nullif(week_ago.new_users_ads, 0) AS to_users_ads_week_ago,
    (today.new_users_ads - month_ago.new_users_ads) / nullif(month_ago.new_users_ads, 0) AS to_users_ads_month_ago,
    (today.new_users_org - day_ago.new_users_org) / nullif(day_ago.new_users_org, 0) AS to_users_org_day_ago,
    (today.new_users_org - week_ago.new_users_org) / nullif(week_ago.new_users_org, 0) AS to_users_org_week_ago,
    (today.new_users_org - month_ago.new_users_org) / nullif(month_ago.new_users_org, 0) AS to_users_org_month_ago
FROM daily AS today
LEFT JOIN daily AS day_ago ON day_ago.event_date = today.event_date - 1
LEFT JOIN daily AS week_ago ON week_ago.event_date = today.event_date - 7
LEFT JOIN daily AS month_ago ON month_ago.event_date = today.event_date - 30
WHERE today.event_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
