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
act AS (
  SELECT e.*, p.name AS publisher_name
  FROM wallet_events e JOIN publishers p ON e.publisher_id = p.id
  WHERE e.accepted = 1 AND e.updated_at >= $start_ts AND e.updated_at < $end_ts
),
chain AS (
  SELECT $month AS month, p.trx_id, p.amount, l.trx_id AS link_trx_id, l.t_id, v.amount AS voucher_amount
  FROM pay p LEFT JOIN lnk l ON p.trx_id = l.trx_id LEFT JOIN vcr v ON l.t_id = v.trx_id
),
trx AS (
  SELECT month, count(trx_id) AS total_trx, sum(amount) AS purchase, sum(voucher_amount) AS idv_voucher,
         count(trx_id) AS trx_purchase, count(link_trx_id) AS trx_voucher
  FROM chain GROUP BY month
),
wal AS (
  SELECT $month AS month,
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
r_main AS (SELECT CAST(sum(total_trx) AS BIGINT) AS total_trx,
       CAST(sum(purchase) AS BIGINT) AS rev_purchase,
       CAST(sum(idv_voucher) AS BIGINT) AS rev_voucher,
       CAST(sum(rev_redeem) AS BIGINT) AS rev_redeem,
       CAST(sum(rev_spend) AS BIGINT) AS rev_spending,
       CAST(sum(trx_purchase) AS BIGINT) AS trx_purchase,
       CAST(sum(trx_voucher) AS BIGINT) AS trx_voucher,
       CAST(sum(trx_redeem) AS BIGINT) AS trx_redeem,
       CAST(sum(trx_spend) AS BIGINT) AS trx_spend, CAST(sum(idv_voucher) - sum(purchase) AS BIGINT) AS margin FROM (SELECT total_trx, purchase, idv_voucher, rev_redeem, rev_spend, trx_purchase, trx_voucher, trx_redeem, trx_spend FROM monthly_history UNION ALL SELECT total_trx, purchase, idv_voucher, rev_redeem, rev_spend, trx_purchase, trx_voucher, trx_redeem, trx_spend FROM live UNION ALL SELECT total_trx, purchase, idv_voucher, rev_redeem, rev_spend, trx_purchase, trx_voucher, trx_redeem, trx_spend FROM external_current)),
r_idv AS (SELECT CAST(sum(total_trx) AS BIGINT) AS total_trx,
       CAST(sum(purchase) AS BIGINT) AS rev_purchase,
       CAST(sum(idv_voucher) AS BIGINT) AS rev_voucher,
       CAST(sum(rev_redeem) AS BIGINT) AS rev_redeem,
       CAST(sum(rev_spend) AS BIGINT) AS rev_spending,
       CAST(sum(trx_purchase) AS BIGINT) AS trx_purchase,
       CAST(sum(trx_voucher) AS BIGINT) AS trx_voucher,
       CAST(sum(trx_redeem) AS BIGINT) AS trx_redeem,
       CAST(sum(trx_spend) AS BIGINT) AS trx_spend, CAST(sum(idv_voucher) - sum(purchase) AS BIGINT) AS margin FROM (SELECT total_trx, purchase, idv_voucher, rev_redeem, rev_spend, trx_purchase, trx_voucher, trx_redeem, trx_spend FROM monthly_history WHERE type = 'idv' UNION ALL SELECT total_trx, purchase, idv_voucher, rev_redeem, rev_spend, trx_purchase, trx_voucher, trx_redeem, trx_spend FROM live)),
r_ndi AS (SELECT CAST(sum(total_trx) AS BIGINT) AS total_trx,
       CAST(sum(purchase) AS BIGINT) AS rev_purchase,
       CAST(sum(idv_voucher) AS BIGINT) AS rev_voucher,
       CAST(sum(rev_redeem) AS BIGINT) AS rev_redeem,
       CAST(sum(rev_spend) AS BIGINT) AS rev_spending,
       CAST(sum(trx_purchase) AS BIGINT) AS trx_purchase,
       CAST(sum(trx_voucher) AS BIGINT) AS trx_voucher,
       CAST(sum(trx_redeem) AS BIGINT) AS trx_redeem,
       CAST(sum(trx_spend) AS BIGINT) AS trx_spend, CAST(NULL AS BIGINT) AS margin FROM (SELECT total_trx, purchase, idv_voucher, rev_redeem, rev_spend, trx_purchase, trx_voucher, trx_redeem, trx_spend FROM monthly_history WHERE type = 'ndi' UNION ALL SELECT total_trx, purchase, idv_voucher, rev_redeem, rev_spend, trx_purchase, trx_voucher, trx_redeem, trx_spend FROM external_current))
SELECT i.rev_purchase AS idv_revenue, n.rev_purchase AS ndi_revenue,
       CASE WHEN i.rev_purchase IS NULL AND n.rev_purchase IS NULL THEN NULL
            ELSE CAST(coalesce(i.rev_purchase, 0) + coalesce(n.rev_purchase, 0) AS BIGINT) END AS combined
FROM r_idv i, r_ndi n
