WITH pay AS (
  SELECT * FROM payments
  WHERE updated_at >= $start_ts AND updated_at < $end_ts
    AND accepted = 1 AND upper(merchant) LIKE '%IDV%'
)
SELECT * FROM pay
