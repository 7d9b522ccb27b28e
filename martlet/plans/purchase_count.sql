-- Purchases per customer and month over the whole table.
SELECT last_day(CAST(t_dat AS DATE)) AS part_date, customer_id, CAST(COUNT(*) AS BIGINT) AS number_of_articles
FROM purchases GROUP BY ALL
