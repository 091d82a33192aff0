SELECT * FROM monthly_history WHERE type = 'idv' ORDER BY month
