WITH daily AS (${app_days})
SELECT today.*,
    (today.dau_total - day_ago.dau_total) / nullif(day_ago.dau_total, 0) AS to_dau_total_day_ago,
    (today.dau_total - week_ago.dau_total) / nullif(week_ago.dau_total, 0) AS to_dau_total_week_ago,
    (today.dau_total - month_ago.dau_total) / nullif(month_ago.dau_total, 0) AS to_dau_total_month_ago,
    (today.dau_ios - day_ago.dau_ios) / nullif(day_ago.dau_ios, 0) AS to_dau_ios_day_ago,
    (today.dau_ios - week_ago.dau_ios) / nullif(week_ago.dau_ios, 0) AS to_dau_ios_week_ago,
    (today.dau_ios - month_ago.dau_ios) / nullif(month_ago.dau_ios, 0) AS to_dau_ios_month_ago,
    (today.dau_drd - day_ago.dau_drd) / nullif(day_ago.dau_drd, 0) AS to_dau_drd_day_ago,
    (today.dau_drd - week_ago.dau_drd) / nullif(week_ago.dau_drd, 0) AS to_dau_drd_week_ago,
    (today.dau_drd - month_ago.dau_drd) / nullif(month_ago.dau_drd, 0) AS to_dau_drd_month_ago
FROM daily AS today
LEFT JOIN daily AS day_ago ON day_ago.event_date = today.event_date - 1
LEFT JOIN daily AS week_ago ON week_ago.event_date = today.event_date - 7
LEFT JOIN daily AS month_ago ON month_ago.event_date = today.event_date - 30
WHERE today.event_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
