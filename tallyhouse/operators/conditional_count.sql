SELECT CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN 1 ELSE 0 END) AS BIGINT) AS redeem_events,
       CAST(sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN 0 ELSE 1 END) AS BIGINT) AS spend_events
FROM wallet_events WHERE accepted = 1 GROUP BY 1
