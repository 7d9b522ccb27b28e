-- Loyalty flag of every stored loyalty row at level 3.
SELECT dm_currency, part_date, customer_id, loyal_months_nr,
       CAST(CASE WHEN loyal_months_nr >= 3 THEN 1 ELSE 0 END AS INT) AS customer_loyality
FROM mart_store WHERE mart = 'loyalty'
