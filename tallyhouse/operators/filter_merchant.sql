SELECT * FROM payments WHERE upper(merchant) LIKE '%IDV%'
