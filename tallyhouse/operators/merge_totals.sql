SELECT CAST(sum(total_trx) AS BIGINT) AS total_trx,
       CAST(sum(purchase) AS BIGINT) AS purchase,
       CAST(sum(idv_voucher) AS BIGINT) AS idv_voucher,
       CAST(sum(rev_redeem) AS BIGINT) AS rev_redeem,
       CAST(sum(rev_spend) AS BIGINT) AS rev_spend,
       CAST(sum(trx_purchase) AS BIGINT) AS trx_purchase,
       CAST(sum(trx_voucher) AS BIGINT) AS trx_voucher,
       CAST(sum(trx_redeem) AS BIGINT) AS trx_redeem,
       CAST(sum(trx_spend) AS BIGINT) AS trx_spend
FROM (SELECT total_trx, purchase, idv_voucher, rev_redeem, rev_spend, trx_purchase, trx_voucher, trx_redeem, trx_spend FROM monthly_history UNION ALL SELECT total_trx, purchase, idv_voucher, rev_redeem, rev_spend, trx_purchase, trx_voucher, trx_redeem, trx_spend FROM external_current)
