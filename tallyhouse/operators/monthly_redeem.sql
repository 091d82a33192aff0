WITH act AS (
  SELECT e.*, p.name AS publisher_name
  FROM wallet_events e JOIN publishers p ON e.publisher_id = p.id
  WHERE e.accepted = 1 AND e.updated_at >= $start_ts AND e.updated_at < $end_ts
),
wal AS (
  SELECT $month AS month,
         sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN 1 ELSE 0 END) AS trx_redeem,
         sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN amount ELSE 0 END) AS rev_redeem,
         sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN 0 ELSE 1 END) AS trx_spend,
         sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN 0 ELSE amount END) AS rev_spend
  FROM act GROUP BY 1
)
SELECT 'idv' AS type, month, CAST(trx_redeem AS BIGINT) AS trx_redeem, CAST(rev_redeem AS BIGINT) AS rev_redeem FROM wal
