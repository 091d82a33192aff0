WITH pay AS (
  SELECT *, CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month FROM payments WHERE accepted = 1 AND upper(merchant) LIKE '%IDV%'
), lnk AS (
  SELECT *, CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month FROM voucher_links WHERE status = 1
), vcr AS (
  SELECT *, CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month FROM vouchers
), act AS (
  SELECT e.*, CAST(date_trunc('month', e.updated_at AT TIME ZONE 'UTC') AS DATE) AS month
  FROM wallet_events e JOIN publishers p ON e.publisher_id = p.id WHERE e.accepted = 1
), trx AS (
  SELECT p.month, count(p.trx_id) AS total_trx, sum(p.amount) AS purchase, sum(v.amount) AS idv_voucher,
         count(p.trx_id) AS trx_purchase, count(l.trx_id) AS trx_voucher
  FROM pay p LEFT JOIN lnk l ON p.trx_id = l.trx_id AND p.month = l.month
  LEFT JOIN vcr v ON l.t_id = v.trx_id AND l.month = v.month
  GROUP BY p.month
), wal AS (
  SELECT month,
         sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN 1 ELSE 0 END) AS trx_redeem,
         sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN amount ELSE 0 END) AS rev_redeem,
         sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN 0 ELSE 1 END) AS trx_spend,
         sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN 0 ELSE amount END) AS rev_spend
  FROM act GROUP BY month
)
SELECT 'idv' AS type, t.month, CAST(t.total_trx AS BIGINT) AS total_trx, CAST(t.purchase AS BIGINT) AS purchase, CAST(t.idv_voucher AS BIGINT) AS idv_voucher, CAST(w.rev_redeem AS BIGINT) AS rev_redeem, CAST(w.rev_spend AS BIGINT) AS rev_spend, CAST(t.trx_purchase AS BIGINT) AS trx_purchase, CAST(t.trx_voucher AS BIGINT) AS trx_voucher, CAST(w.trx_redeem AS BIGINT) AS trx_redeem, CAST(w.trx_spend AS BIGINT) AS trx_spend
FROM trx t LEFT JOIN wal w ON t.month = w.month
