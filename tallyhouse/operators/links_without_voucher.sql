WITH lnk AS (
  SELECT * FROM voucher_links
  WHERE status = 1 AND updated_at >= $start_ts AND updated_at < $end_ts
),
vcr AS (
  SELECT * FROM vouchers
  WHERE updated_at >= $start_ts AND updated_at < $end_ts
)
SELECT l.* FROM lnk l WHERE NOT EXISTS (SELECT 1 FROM vcr v WHERE v.trx_id = l.t_id)
