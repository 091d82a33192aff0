SELECT CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS row_count, count(trx_id) AS with_trx_id
FROM payments GROUP BY 1
