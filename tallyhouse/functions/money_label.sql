SELECT type, month, purchase, CASE WHEN purchase IS NULL THEN NULL WHEN CAST(purchase AS DOUBLE) >= 1e9 THEN 'Rp ' || format('{:.2f}', CAST(purchase AS DOUBLE) / 1e9) || ' B' ELSE 'Rp ' || format('{:,.0f}', CAST(purchase AS DOUBLE)) END AS label FROM monthly_history
