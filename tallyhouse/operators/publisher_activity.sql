WITH star AS (
  SELECT e.*, p.name AS publisher_name
  FROM wallet_events e JOIN publishers p ON e.publisher_id = p.id
  WHERE e.accepted = 1
)
SELECT publisher_id, publisher_name, CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN 1 ELSE 0 END) AS BIGINT) AS trx_redeem,
       CAST(sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN amount ELSE 0 END) AS BIGINT) AS rev_redeem,
       CAST(sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN 0 ELSE 1 END) AS BIGINT) AS trx_spend,
       CAST(sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN 0 ELSE amount END) AS BIGINT) AS rev_spend
FROM star GROUP BY 1, 2, 3
