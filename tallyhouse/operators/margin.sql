SELECT type, CAST(sum(idv_voucher) AS BIGINT) AS rev_voucher, CAST(sum(purchase) AS BIGINT) AS rev_purchase,
       CAST(sum(idv_voucher) - sum(purchase) AS BIGINT) AS margin
FROM monthly_history GROUP BY type
