WITH purchases AS (
  SELECT CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month, count(trx_id) AS total_trx, sum(amount) AS purchase
  FROM payments WHERE accepted = 1 AND upper(merchant) LIKE '%IDV%' GROUP BY 1
), star AS (
  SELECT e.* FROM wallet_events e JOIN publishers p ON e.publisher_id = p.id WHERE e.accepted = 1
), activity AS (
  SELECT CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month,
         sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN 1 ELSE 0 END) AS trx_redeem,
         sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN amount ELSE 0 END) AS rev_redeem,
         sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN 0 ELSE 1 END) AS trx_spend,
         sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN 0 ELSE amount END) AS rev_spend
  FROM star GROUP BY 1
)
SELECT p.month, CAST(p.total_trx AS BIGINT) AS total_trx, CAST(p.purchase AS BIGINT) AS purchase,
       CAST(a.trx_redeem AS BIGINT) AS trx_redeem, CAST(a.rev_redeem AS BIGINT) AS rev_redeem
FROM purchases p LEFT JOIN activity a ON p.month = a.month
