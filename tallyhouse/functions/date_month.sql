SELECT DISTINCT CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(date_trunc('month', CAST(updated_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month FROM payments
