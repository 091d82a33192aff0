SELECT publisher_id, product, amount, accepted, updated_at FROM wallet_events
