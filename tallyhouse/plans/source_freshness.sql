SELECT 'payments' AS source, count(*) AS row_count,
       count(*) FILTER (WHERE updated_at >= $start_ts AND updated_at < $end_ts) AS open_month_rows,
       min(updated_at) AS earliest, max(updated_at) AS latest FROM payments
UNION ALL
SELECT 'voucher_links' AS source, count(*) AS row_count,
       count(*) FILTER (WHERE updated_at >= $start_ts AND updated_at < $end_ts) AS open_month_rows,
       min(updated_at) AS earliest, max(updated_at) AS latest FROM voucher_links
UNION ALL
SELECT 'vouchers' AS source, count(*) AS row_count,
       count(*) FILTER (WHERE updated_at >= $start_ts AND updated_at < $end_ts) AS open_month_rows,
       min(updated_at) AS earliest, max(updated_at) AS latest FROM vouchers
UNION ALL
SELECT 'wallet_events' AS source, count(*) AS row_count,
       count(*) FILTER (WHERE updated_at >= $start_ts AND updated_at < $end_ts) AS open_month_rows,
       min(updated_at) AS earliest, max(updated_at) AS latest FROM wallet_events
