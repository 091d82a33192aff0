SELECT type, month, total_trx AS total_trx, purchase AS rev_purchase, idv_voucher AS rev_voucher, rev_redeem AS rev_redeem, rev_spend AS rev_spending, trx_purchase AS trx_purchase, trx_voucher AS trx_voucher, trx_redeem AS trx_redeem, trx_spend AS trx_spend FROM monthly_history
