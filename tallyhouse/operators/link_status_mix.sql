SELECT CAST(date_trunc('month', updated_at AT TIME ZONE 'UTC') AS DATE) AS month, status,
       count(*) AS links, CAST(sum(amount) AS BIGINT) AS link_amount
FROM voucher_links
GROUP BY 1, 2
