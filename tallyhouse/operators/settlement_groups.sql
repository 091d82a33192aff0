WITH RECURSIVE ties AS (
  SELECT DISTINCT trx_id, t_id FROM voucher_links WHERE status = 1 AND trx_id IS NOT NULL
), near AS (
  SELECT DISTINCT x.trx_id AS a, y.trx_id AS b FROM ties x JOIN ties y ON x.t_id = y.t_id
), reached AS (
  SELECT a, b FROM near UNION SELECT r.a, n.b FROM reached r JOIN near n ON r.b = n.a
), pay AS (
  SELECT DISTINCT * FROM payments WHERE accepted = 1 AND upper(merchant) LIKE '%IDV%' AND trx_id IS NOT NULL
), ids AS (
  SELECT a AS id, min(b) AS group_id FROM reached GROUP BY a
  UNION SELECT trx_id, trx_id FROM pay WHERE trx_id NOT IN (SELECT trx_id FROM ties)
), paid AS (
  SELECT i.group_id, count(DISTINCT i.id) AS payment_ids, count(p.accepted) AS eligible, coalesce(sum(p.amount), 0) AS paid
  FROM ids i LEFT JOIN pay p ON p.trx_id = i.id GROUP BY 1
), issued AS (
  SELECT t.group_id, count(DISTINCT t.t_id) AS voucher_ids, coalesce(sum(v.amount), 0) AS issued
  FROM (SELECT DISTINCT i.group_id, l.t_id FROM ties l JOIN ids i ON i.id = l.trx_id) t
  LEFT JOIN (SELECT DISTINCT * FROM vouchers) v ON v.trx_id = t.t_id GROUP BY 1
)
SELECT p.group_id, p.payment_ids, coalesce(i.voucher_ids, 0) AS voucher_ids, CAST(p.paid AS BIGINT) AS paid,
       CAST(coalesce(i.issued, 0) AS BIGINT) AS issued, CAST(coalesce(i.issued, 0) - p.paid AS BIGINT) AS gap
FROM paid p LEFT JOIN issued i ON i.group_id = p.group_id WHERE p.eligible > 0
