-- Purchases of August 2019, all columns as written.
SELECT * FROM purchases WHERE t_dat BETWEEN '2019-08-01' AND '2019-08-31'
