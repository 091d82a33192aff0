SELECT DISTINCT merchant, upper(merchant) AS merchant_upper FROM payments
