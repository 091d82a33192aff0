WITH pay AS (
  SELECT * FROM payments
  WHERE updated_at >= $close_start_ts AND updated_at < $close_end_ts
    AND accepted = 1 AND upper(merchant) LIKE '%IDV%'
),
lnk AS (
  SELECT * FROM voucher_links
  WHERE status = 1 AND updated_at >= $close_start_ts AND updated_at < $close_end_ts
),
vcr AS (
  SELECT * FROM vouchers
  WHERE updated_at >= $close_start_ts AND updated_at < $close_end_ts
),
act AS (
  SELECT e.*, p.name AS publisher_name
  FROM wallet_events e JOIN publishers p ON e.publisher_id = p.id
  WHERE e.accepted = 1 AND e.updated_at >= $close_start_ts AND e.updated_at < $close_end_ts
),
chain AS (
  SELECT $close_month AS month, p.trx_id, p.amount, l.trx_id AS link_trx_id, l.t_id, v.amount AS voucher_amount
  FROM pay p LEFT JOIN lnk l ON p.trx_id = l.trx_id LEFT JOIN vcr v ON l.t_id = v.trx_id
),
trx AS (
  SELECT month, count(trx_id) AS total_trx, sum(amount) AS purchase, sum(voucher_amount) AS idv_voucher,
         count(trx_id) AS trx_purchase, count(link_trx_id) AS trx_voucher
  FROM chain GROUP BY month
),
wal AS (
  SELECT $close_month AS month,
         sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN 1 ELSE 0 END) AS trx_redeem,
         sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN amount ELSE 0 END) AS rev_redeem,
         sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN 0 ELSE 1 END) AS trx_spend,
         sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN 0 ELSE amount END) AS rev_spend
  FROM act GROUP BY 1
),
live AS (
  SELECT 'idv' AS type, t.month, t.total_trx, t.purchase, t.idv_voucher, w.rev_redeem, w.rev_spend,
         t.trx_purchase, t.trx_voucher, w.trx_redeem, w.trx_spend
  FROM trx t LEFT JOIN wal w ON t.month = w.month
),
has_live AS (SELECT count(*) AS n FROM live)
SELECT type, month, total_trx, purchase, idv_voucher, rev_redeem, rev_spend, trx_purchase, trx_voucher, trx_redeem, trx_spend FROM monthly_history WHERE type IS NULL OR type <> 'idv' OR month <> $close_month
UNION ALL
SELECT type, month, total_trx, purchase, idv_voucher, rev_redeem, rev_spend, trx_purchase, trx_voucher, trx_redeem, trx_spend FROM monthly_history WHERE type = 'idv' AND month = $close_month AND (SELECT n FROM has_live) = 0
UNION ALL
SELECT type, month, CAST(total_trx AS BIGINT), CAST(purchase AS BIGINT), CAST(idv_voucher AS BIGINT), CAST(rev_redeem AS BIGINT), CAST(rev_spend AS BIGINT), CAST(trx_purchase AS BIGINT), CAST(trx_voucher AS BIGINT), CAST(trx_redeem AS BIGINT), CAST(trx_spend AS BIGINT) FROM live
