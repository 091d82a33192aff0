SELECT trx_id, amount, item, merchant, accepted, updated_at FROM payments
