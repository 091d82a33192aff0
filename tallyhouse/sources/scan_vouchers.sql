SELECT trx_id, amount, item, updated_at FROM vouchers
