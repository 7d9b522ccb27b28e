-- Each purchase's price in BYN.
WITH tx AS (SELECT t_dat, customer_id, article_id, CAST(price AS DECIMAL(20,17)) AS price, price AS p_raw, currency, current_exchange_rate FROM purchases)
SELECT t_dat, customer_id, article_id, currency, p_raw AS price, CASE WHEN currency = 'BYN' THEN CAST(price AS DECIMAL(28,17)) ELSE CAST(round(price * CAST(NULLIF(regexp_extract(upper(current_exchange_rate), '[''"]BYN[''"]\s*:\s*[''"]?([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(18,8)), 17) AS DECIMAL(28,17)) END AS dm_price
FROM tx
