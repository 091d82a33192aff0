SELECT * FROM voucher_links WHERE status = 1
