SELECT DISTINCT merchant, upper(merchant) LIKE '%IDV%' AS matches FROM payments
