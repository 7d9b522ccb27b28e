-- Rate into BYN read from each purchase's own rate text.
SELECT t_dat, customer_id, article_id, currency, current_exchange_rate, CAST(NULLIF(regexp_extract(upper(current_exchange_rate), '[''"]BYN[''"]\s*:\s*[''"]?([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(18,8)) AS rate FROM purchases
