WITH pay AS (
  SELECT * FROM payments
  WHERE updated_at >= $start_ts AND updated_at < $end_ts
    AND accepted = 1 AND upper(merchant) LIKE '%IDV%'
),
lnk AS (
  SELECT * FROM voucher_links
  WHERE status = 1 AND updated_at >= $start_ts AND updated_at < $end_ts
)
SELECT p.* FROM pay p WHERE NOT EXISTS (SELECT 1 FROM lnk l WHERE l.trx_id = p.trx_id)
