WITH pay AS (
  SELECT * FROM payments
  WHERE updated_at >= $start_ts AND updated_at < $end_ts
    AND accepted = 1 AND upper(merchant) LIKE '%IDV%'
),
lnk AS (
  SELECT * FROM voucher_links
  WHERE status = 1 AND updated_at >= $start_ts AND updated_at < $end_ts
),
vcr AS (
  SELECT * FROM vouchers
  WHERE updated_at >= $start_ts AND updated_at < $end_ts
),
chain AS (
  SELECT $month AS month, p.trx_id, p.amount, l.trx_id AS link_trx_id, l.t_id, v.amount AS voucher_amount
  FROM pay p LEFT JOIN lnk l ON p.trx_id = l.trx_id LEFT JOIN vcr v ON l.t_id = v.trx_id
),
per_id AS (
  SELECT trx_id, count(*) AS chain_rows, sum(amount) AS counted_amount FROM chain
  WHERE trx_id IS NOT NULL GROUP BY trx_id HAVING count(*) > 1
)
SELECT c.trx_id,
       (SELECT count(*) FROM pay p WHERE p.trx_id = c.trx_id) AS payment_rows,
       (SELECT count(*) FROM lnk l WHERE l.trx_id = c.trx_id) AS link_rows,
       CAST(c.chain_rows AS BIGINT) AS chain_rows, CAST(c.counted_amount AS BIGINT) AS counted_amount
FROM per_id c
