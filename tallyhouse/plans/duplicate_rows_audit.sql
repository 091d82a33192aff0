WITH d AS (
  SELECT 'payments' AS source, (SELECT count(*) FROM payments) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS distinct_rows
  UNION ALL SELECT 'voucher_links' AS source, (SELECT count(*) FROM voucher_links) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM voucher_links)) AS distinct_rows
  UNION ALL SELECT 'vouchers' AS source, (SELECT count(*) FROM vouchers) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM vouchers)) AS distinct_rows
  UNION ALL SELECT 'wallet_events' AS source, (SELECT count(*) FROM wallet_events) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM wallet_events)) AS distinct_rows
  UNION ALL SELECT 'publishers' AS source, (SELECT count(*) FROM publishers) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM publishers)) AS distinct_rows
  UNION ALL SELECT 'monthly_history' AS source, (SELECT count(*) FROM monthly_history) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM monthly_history)) AS distinct_rows
  UNION ALL SELECT 'external_current' AS source, (SELECT count(*) FROM external_current) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM external_current)) AS distinct_rows
)
SELECT source, row_count, distinct_rows, row_count - distinct_rows AS repeated_rows FROM d
