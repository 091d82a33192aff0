SELECT CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month, CAST(sum(amount) AS BIGINT) AS amount_sum
FROM payments GROUP BY 1
