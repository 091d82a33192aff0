SELECT publisher_id,
       CAST(CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC' AS window_start,
       CAST(CAST(updated_at AT TIME ZONE 'UTC' AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS redemptions, CAST(sum(amount) AS BIGINT) AS amount
FROM wallet_events
WHERE accepted = 1 AND coalesce(product IN ('idv_credit', 'idv_voucher'), false) AND publisher_id IS NOT NULL
GROUP BY 1, 2, 3
