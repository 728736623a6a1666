SELECT metric, metric_label, t_15m, value, previous_value, deviation, lower, upper,
    concat_ws(chr(10),
        'Anomaly in ' || metric_label || ' at ' || strftime(t_15m, '%Y-%m-%d %H:%M'),
        'Value: ' || rtrim(rtrim(format('{:.4f}', value), '0'), '.'),
        'Deviation from the previous value: ' || coalesce(format('{:.2f}%', deviation * 100), 'n/a')
    ) AS text
FROM (${latest_point}) JOIN metric_registry USING (metric) WHERE is_alert
