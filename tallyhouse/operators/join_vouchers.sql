WITH lnk AS (
  SELECT * FROM voucher_links
  WHERE status = 1 AND updated_at >= $start_ts AND updated_at < $end_ts
),
vcr AS (
  SELECT * FROM vouchers
  WHERE updated_at >= $start_ts AND updated_at < $end_ts
)
SELECT l.trx_id, l.t_id, v.trx_id AS voucher_id, v.amount AS voucher_amount, v.item AS voucher_item
FROM lnk l LEFT JOIN vcr v ON l.t_id = v.trx_id
