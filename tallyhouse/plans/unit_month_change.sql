WITH m AS (
  SELECT type, month, sum(purchase) AS purchase FROM monthly_history WHERE type IN ('idv', 'ndi') GROUP BY 1, 2
)
SELECT c.type, c.month, CAST(c.purchase AS BIGINT) AS purchase, CAST(p.purchase AS BIGINT) AS prev_purchase,
       CAST(c.purchase - p.purchase AS BIGINT) AS change
FROM m c LEFT JOIN m p ON p.type = c.type AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
