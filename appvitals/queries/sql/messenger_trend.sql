WITH daily AS (${messenger_days})
SELECT today.*,
    (today.dau_mssg - day_ago.dau_mssg) / nullif(day_ago.dau_mssg, 0) AS to_dau_mssg_day_ago,
    (today.dau_mssg - week_ago.dau_mssg) / nullif(week_ago.dau_mssg, 0) AS to_dau_mssg_week_ago,
    (today.dau_mssg - month_ago.dau_mssg) / nullif(month_ago.dau_mssg, 0) AS to_dau_mssg_month_ago,
    (today.num_mssg - day_ago.num_mssg) / nullif(day_ago.num_mssg, 0) AS to_num_mssg_day_ago,
    (today.num_mssg - week_ago.num_mssg) / nullif(week_ago.num_mssg, 0) AS to_num_mssg_week_ago,
    (today.num_mssg - month_ago.num_mssg) / nullif(month_ago.num_mssg, 0) AS to_num_mssg_month_ago,
    (today.mpu_mssg - day_ago.mpu_mssg) / nullif(day_ago.mpu_mssg, 0) AS to_mpu_mssg_day_ago,
    (today.mpu_mssg - week_ago.mpu_mssg) / nullif(week_ago.mpu_mssg, 0) AS to_mpu_mssg_week_ago,
    (today.mpu_mssg - month_ago.mpu_mssg) / nullif(month_ago.mpu_mssg, 0) AS to_mpu_mssg_month_ago
FROM daily AS today
LEFT JOIN daily AS day_ago ON day_ago.event_date = today.event_date - 1
LEFT JOIN daily AS week_ago ON week_ago.event_date = today.event_date - 7
LEFT JOIN daily AS month_ago ON month_ago.event_date = today.event_date - 30
WHERE today.event_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
