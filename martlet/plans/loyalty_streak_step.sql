-- August 2019 streak continuing the stored July streak (USD, level 3).
SELECT b.customer_id, CAST(COALESCE(s.loyal_months_nr, 0) + 1 AS INT) AS loyal_months_nr
FROM (SELECT DISTINCT customer_id FROM purchases WHERE t_dat BETWEEN '2019-08-01' AND '2019-08-31') b
LEFT JOIN (SELECT DISTINCT customer_id, loyal_months_nr FROM mart_store
           WHERE mart = 'loyalty' AND dm_currency = 'USD' AND part_date = DATE '2019-07-31') s
  ON s.customer_id = b.customer_id
