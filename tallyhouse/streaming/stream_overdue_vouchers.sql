WITH clock AS (
  SELECT max(latest) AS latest FROM (
    SELECT max(updated_at) AS latest FROM payments UNION ALL SELECT max(updated_at) FROM voucher_links UNION ALL SELECT max(updated_at) FROM vouchers)
), issues AS (
  SELECT l.trx_id, min(v.updated_at) AS issued_at FROM voucher_links l JOIN vouchers v ON v.trx_id = l.t_id WHERE l.status = 1 GROUP BY l.trx_id
)
SELECT p.trx_id, p.amount, p.merchant, p.updated_at, i.issued_at
FROM payments p CROSS JOIN clock c LEFT JOIN issues i ON i.trx_id = p.trx_id
WHERE p.accepted = 1 AND upper(p.merchant) LIKE '%IDV%' AND p.updated_at + INTERVAL 24 HOURS <= c.latest
  AND (i.issued_at IS NULL OR i.issued_at > p.updated_at + INTERVAL 24 HOURS)
