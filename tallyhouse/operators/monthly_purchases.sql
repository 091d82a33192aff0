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
trx AS (
  SELECT month, count(trx_id) AS total_trx, sum(amount) AS purchase, sum(voucher_amount) AS idv_voucher,
         count(trx_id) AS trx_purchase, count(link_trx_id) AS trx_voucher
  FROM chain GROUP BY month
)
SELECT month, CAST(total_trx AS BIGINT) AS total_trx, CAST(purchase AS BIGINT) AS purchase,
       CAST(idv_voucher AS BIGINT) AS idv_voucher, CAST(trx_purchase AS BIGINT) AS trx_purchase,
       CAST(trx_voucher AS BIGINT) AS trx_voucher
FROM trx
