WITH pay AS (
  SELECT *, CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month FROM payments WHERE accepted = 1 AND upper(merchant) LIKE '%IDV%'
), lnk AS (
  SELECT *, CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month FROM voucher_links WHERE status = 1
), vcr AS (
  SELECT *, CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month FROM vouchers
), chain AS (
  SELECT p.month, p.merchant, p.item, p.trx_id, p.amount, l.trx_id AS link_trx_id, v.amount AS voucher_amount
  FROM pay p LEFT JOIN lnk l ON p.trx_id = l.trx_id AND p.month = l.month
  LEFT JOIN vcr v ON l.t_id = v.trx_id AND l.month = v.month
), levels AS (
  SELECT 'month' AS level, month, NULL AS merchant, NULL AS item, count(trx_id) AS total_trx, count(link_trx_id) AS trx_voucher, sum(amount) AS rev_purchase, sum(voucher_amount) AS rev_voucher FROM chain GROUP BY month
  UNION ALL SELECT 'merchant', month, merchant, NULL, count(trx_id), count(link_trx_id), sum(amount), sum(voucher_amount) FROM chain GROUP BY month, merchant
  UNION ALL SELECT 'item', month, merchant, item, count(trx_id), count(link_trx_id), sum(amount), sum(voucher_amount) FROM chain GROUP BY month, merchant, item
)
SELECT level, month, merchant, item, total_trx, trx_voucher, CAST(rev_purchase AS BIGINT) AS rev_purchase, CAST(rev_voucher AS BIGINT) AS rev_voucher,
       CAST(rev_voucher - rev_purchase AS BIGINT) AS margin
FROM levels
