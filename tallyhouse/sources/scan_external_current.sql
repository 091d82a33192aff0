SELECT total_trx, purchase, idv_voucher, rev_redeem, rev_spend, trx_purchase, trx_voucher, trx_redeem, trx_spend FROM external_current
