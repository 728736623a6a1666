SELECT t_15m, t_15m::DATE AS t_date, strftime(t_15m, '%H:%M') AS t_hm,
    (max(value) FILTER (metric = 'mssg_dau'))::BIGINT AS mssg_dau,
    (max(value) FILTER (metric = 'mssg_messages'))::BIGINT AS mssg_messages,
    max(value) FILTER (metric = 'mssg_mpu') AS mssg_mpu
FROM (${recent_points}) WHERE starts_with(metric, 'mssg_') GROUP BY t_15m ORDER BY t_15m
