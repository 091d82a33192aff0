WITH pay AS (
  SELECT * FROM payments
  WHERE updated_at >= $start_ts AND updated_at < $end_ts
    AND accepted = 1 AND upper(merchant) LIKE '%IDV%'
),
act AS (
  SELECT e.*, p.name AS publisher_name
  FROM wallet_events e JOIN publishers p ON e.publisher_id = p.id
  WHERE e.accepted = 1 AND e.updated_at >= $start_ts AND e.updated_at < $end_ts
),
p AS (SELECT CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day, count(trx_id) AS trx_purchase, sum(amount) AS purchase FROM pay GROUP BY 1),
w AS (
  SELECT CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day,
         sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN 1 ELSE 0 END) AS trx_redeem,
         sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN amount ELSE 0 END) AS rev_redeem,
         sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN 0 ELSE 1 END) AS trx_spend,
         sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN 0 ELSE amount END) AS rev_spend
  FROM act GROUP BY 1
)
SELECT coalesce(p.day, w.day) AS day,
       CAST(coalesce(p.trx_purchase, 0) AS BIGINT) AS trx_purchase, CAST(p.purchase AS BIGINT) AS purchase,
       CAST(coalesce(w.trx_redeem, 0) AS BIGINT) AS trx_redeem, CAST(w.rev_redeem AS BIGINT) AS rev_redeem,
       CAST(coalesce(w.trx_spend, 0) AS BIGINT) AS trx_spend, CAST(w.rev_spend AS BIGINT) AS rev_spend
FROM p FULL OUTER JOIN w ON p.day = w.day
