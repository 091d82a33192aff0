WITH act AS (
  SELECT e.*, p.name AS publisher_name
  FROM wallet_events e JOIN publishers p ON e.publisher_id = p.id
  WHERE e.accepted = 1 AND e.updated_at >= $start_ts AND e.updated_at < $end_ts
)
SELECT publisher_id, product, amount, accepted, updated_at, publisher_name FROM act
