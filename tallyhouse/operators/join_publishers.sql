SELECT e.publisher_id, e.product, e.amount, e.accepted, e.updated_at, p.id, p.name
FROM wallet_events e JOIN publishers p ON e.publisher_id = p.id
