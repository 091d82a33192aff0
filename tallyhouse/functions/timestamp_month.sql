SELECT updated_at, CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS TIMESTAMP) AT TIME ZONE 'UTC' AS month_start FROM wallet_events
