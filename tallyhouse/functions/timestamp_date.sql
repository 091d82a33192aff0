SELECT trx_id, updated_at, CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day FROM payments
