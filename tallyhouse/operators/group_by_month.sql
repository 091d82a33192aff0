SELECT CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS events, count(*) FILTER (WHERE accepted = 1) AS accepted_events
FROM wallet_events GROUP BY 1
