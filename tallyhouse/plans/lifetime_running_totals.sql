WITH m AS (
  SELECT type, month, sum(purchase) AS purchase, sum(idv_voucher) AS voucher
  FROM monthly_history WHERE type IN ('idv', 'ndi') GROUP BY 1, 2
), c AS (
  SELECT type, month,
         sum(purchase) OVER (PARTITION BY type ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_purchase,
         sum(voucher) OVER (PARTITION BY type ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_voucher
  FROM m
)
SELECT type, month, CAST(cum_purchase AS BIGINT) AS cum_purchase, CAST(cum_voucher AS BIGINT) AS cum_voucher,
       CAST(cum_voucher - cum_purchase AS BIGINT) AS cum_margin
FROM c
