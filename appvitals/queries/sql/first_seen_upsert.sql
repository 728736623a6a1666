SELECT user_id, source, min(event_date) AS first_date, min(load) AS inserted_in,
    first(load ORDER BY event_date, load) AS updated_in
FROM (
    SELECT *, 1 + (loaded_at >= TIMESTAMP '2024-03-01')::INT + (loaded_at >= TIMESTAMP '2024-03-31')::INT AS load
    FROM (${user_events})
)
GROUP BY 1, 2
