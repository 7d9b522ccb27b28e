-- Date, customer, article and price of every purchase, typed.
SELECT CAST(t_dat AS DATE) AS t_dat, customer_id, article_id, CAST(price AS DECIMAL(27,17)) AS price FROM purchases
