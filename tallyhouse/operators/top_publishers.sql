WITH ev AS (
  SELECT * FROM wallet_events e
  WHERE accepted = 1 AND updated_at >= $start_ts AND updated_at < $end_ts
    AND EXISTS (SELECT 1 FROM publishers p WHERE p.id = e.publisher_id)
), per AS (
  SELECT publisher_id,
         CAST(coalesce(sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN NULL ELSE amount END), 0) AS BIGINT) AS rev_spend,
         CAST(sum(CASE WHEN coalesce(product IN ('idv_credit', 'idv_voucher'), false) THEN 0 ELSE 1 END) AS BIGINT) AS trx_spend
  FROM ev GROUP BY publisher_id
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY rev_spend DESC, publisher_id ASC) AS INTEGER) AS place, publisher_id, rev_spend, trx_spend
  FROM per
)
SELECT * FROM ranked WHERE place <= 10
