SELECT product, coalesce(product IN ('idv_credit', 'idv_voucher'), false) AS is_redemption, count(*) AS events FROM wallet_events GROUP BY product
