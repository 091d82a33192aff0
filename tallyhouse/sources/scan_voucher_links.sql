SELECT trx_id, t_id, amount, status, updated_at FROM voucher_links
