SELECT CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month, count(trx_id) AS trx_purchase, CAST(sum(amount) AS BIGINT) AS purchase
FROM payments WHERE accepted = 1 AND upper(merchant) LIKE '%IDV%' GROUP BY 1
