WITH pay AS (
  SELECT *, CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month FROM payments
), lnk AS (
  SELECT *, CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month FROM voucher_links WHERE status = 1
), vcr AS (
  SELECT *, CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month FROM vouchers
), flags AS (
  SELECT month, merchant, amount, coalesce(accepted = 1, false) AS a,
         coalesce(accepted = 1, false) AND (month, trx_id) IN (SELECT (month, trx_id) FROM lnk WHERE trx_id IS NOT NULL) AS l,
         coalesce(accepted = 1, false) AND (month, trx_id) IN (
           SELECT (lnk.month, lnk.trx_id) FROM lnk JOIN vcr ON lnk.t_id = vcr.trx_id AND lnk.month = vcr.month WHERE lnk.trx_id IS NOT NULL) AS i
  FROM pay
)
SELECT month, merchant, count(*) AS attempts, count(*) FILTER (a) AS accepted, count(*) FILTER (l) AS linked, count(*) FILTER (i) AS issued,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS attempted_amount, CAST(coalesce(sum(amount) FILTER (a), 0) AS BIGINT) AS accepted_amount,
       CAST(coalesce(sum(amount) FILTER (l), 0) AS BIGINT) AS linked_amount, CAST(coalesce(sum(amount) FILTER (i), 0) AS BIGINT) AS issued_amount
FROM flags GROUP BY month, merchant
