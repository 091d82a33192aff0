SELECT e.publisher_id, e.product, e.amount, e.accepted, e.updated_at, p.name AS publisher_name
FROM wallet_events e JOIN publishers p ON e.publisher_id = p.id
WHERE e.accepted = 1
