SELECT merchant, count(trx_id) AS payments, CAST(sum(amount) AS BIGINT) AS amount_sum,
       coalesce(upper(merchant) LIKE '%IDV%', false) AS counted
FROM payments WHERE accepted = 1 AND updated_at >= $start_ts AND updated_at < $end_ts
GROUP BY merchant
