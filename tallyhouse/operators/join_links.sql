WITH pay AS (
  SELECT * FROM payments
  WHERE updated_at >= $start_ts AND updated_at < $end_ts
    AND accepted = 1 AND upper(merchant) LIKE '%IDV%'
),
lnk AS (
  SELECT * FROM voucher_links
  WHERE status = 1 AND updated_at >= $start_ts AND updated_at < $end_ts
)
SELECT p.trx_id, p.amount, l.trx_id AS link_trx_id, l.t_id, l.updated_at AS link_updated_at
FROM pay p LEFT JOIN lnk l ON p.trx_id = l.trx_id
