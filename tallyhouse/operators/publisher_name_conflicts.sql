WITH listed AS (
  SELECT id, count(*) AS listings, count(DISTINCT name) AS distinct_names
  FROM publishers GROUP BY id HAVING count(*) > 1
), per_id AS (
  SELECT publisher_id, count(*) AS accepted_events FROM wallet_events WHERE accepted = 1 GROUP BY publisher_id
)
SELECT l.id, l.listings, l.distinct_names, coalesce(p.accepted_events, 0) AS accepted_events,
       coalesce(p.accepted_events, 0) * (l.listings - 1) AS extra_event_rows
FROM listed l LEFT JOIN per_id p ON p.publisher_id = l.id
