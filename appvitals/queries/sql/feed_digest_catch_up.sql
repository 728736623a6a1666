SELECT * FROM (${feed_texts})
WHERE NOT EXISTS (
    SELECT 1 FROM outbox_history
    WHERE channel = 'team' AND kind = 'feed_digest' AND item_key = 'digest' AND period_start = event_date::TIMESTAMP
)
