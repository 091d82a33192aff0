SELECT type, month, total_trx, CASE WHEN total_trx IS NULL THEN NULL ELSE format('{:,}', total_trx) || ' Trx' END AS label FROM monthly_history
