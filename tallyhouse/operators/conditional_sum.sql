SELECT CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN amount ELSE 0 END) AS BIGINT) AS redeem_amount,
       CAST(sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN 0 ELSE amount END) AS BIGINT) AS spend_amount
FROM wallet_events WHERE accepted = 1 GROUP BY 1
