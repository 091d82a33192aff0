WITH pay AS (
  SELECT *, CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month FROM payments WHERE accepted = 1 AND upper(merchant) LIKE '%IDV%'
), lnk AS (
  SELECT *, CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month FROM voucher_links WHERE status = 1
), vcr AS (
  SELECT *, CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month FROM vouchers
), reported AS (
  SELECT p.month, sum(p.amount) AS purchase, sum(v.amount) AS voucher
  FROM pay p LEFT JOIN lnk l ON p.trx_id = l.trx_id AND p.month = l.month
  LEFT JOIN vcr v ON l.t_id = v.trx_id AND l.month = v.month
  GROUP BY p.month
), paid AS (
  SELECT month, sum(amount) AS paid FROM (SELECT DISTINCT * FROM pay) GROUP BY month
), tied AS (
  SELECT l.t_id, CASE WHEN l.month = p.month THEN l.month END AS month FROM lnk l JOIN pay p ON p.trx_id = l.trx_id
), issued AS (
  SELECT month, sum(amount) AS issued, sum(amount) FILTER ((trx_id, month) IN (SELECT (t_id, month) FROM tied WHERE month IS NOT NULL)) AS same_month
  FROM (SELECT DISTINCT * FROM vcr) v WHERE trx_id IN (SELECT t_id FROM tied) GROUP BY month
), months AS (
  SELECT month FROM paid UNION SELECT month FROM issued
)
SELECT m.month, CAST(coalesce(r.purchase, 0) AS BIGINT) AS reported_purchase, CAST(coalesce(r.purchase, 0) - coalesce(p.paid, 0) AS BIGINT) AS repeated_purchase,
       CAST(coalesce(p.paid, 0) AS BIGINT) AS paid, CAST(coalesce(r.voucher, 0) AS BIGINT) AS reported_voucher,
       CAST(coalesce(r.voucher, 0) - coalesce(i.same_month, 0) AS BIGINT) AS repeated_voucher,
       CAST(coalesce(i.issued, 0) - coalesce(i.same_month, 0) AS BIGINT) AS cutoff_voucher, CAST(coalesce(i.issued, 0) AS BIGINT) AS issued
FROM months m LEFT JOIN reported r ON r.month = m.month LEFT JOIN paid p ON p.month = m.month LEFT JOIN issued i ON i.month = m.month
