-- Sum of prices as written per customer and month.
SELECT last_day(CAST(t_dat AS DATE)) AS part_date, customer_id,
       CAST(SUM(CAST(price AS DECIMAL(27,17))) AS DECIMAL(38,17)) AS transaction_amount
FROM purchases GROUP BY ALL
