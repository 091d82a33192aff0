WITH h AS (
  SELECT *, count(*) OVER (PARTITION BY type, month) AS copies FROM monthly_history
)
SELECT type, month, 'unknown_type' AS problem FROM h WHERE type IS NULL OR type NOT IN ('idv', 'ndi')
UNION ALL SELECT type, month, 'repeated_month' FROM h WHERE copies > 1
UNION ALL SELECT type, month, 'null_measure' FROM h WHERE total_trx IS NULL OR purchase IS NULL OR idv_voucher IS NULL OR rev_redeem IS NULL OR rev_spend IS NULL OR trx_purchase IS NULL OR trx_voucher IS NULL OR trx_redeem IS NULL OR trx_spend IS NULL
UNION ALL SELECT type, month, 'open_month' FROM h WHERE month >= $month
