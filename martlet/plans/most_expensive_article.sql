-- Most expensive article per customer and month, prices in USD.
WITH tx AS (
  SELECT CAST(t_dat AS DATE) AS t_dat, customer_id, article_id,
         CASE WHEN regexp_full_match(article_id, '[0-9]{1,10}') THEN CAST(article_id AS BIGINT) END AS article_key,
         CAST(price AS DECIMAL(20,17)) AS price, currency, current_exchange_rate
  FROM purchases 
)
SELECT last_day(t_dat) AS part_date, customer_id,
       first(article_id ORDER BY CASE WHEN currency = 'USD' THEN CAST(price AS DECIMAL(28,17)) ELSE CAST(round(price * CAST(NULLIF(regexp_extract(upper(current_exchange_rate), '[''"]USD[''"]\s*:\s*[''"]?([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(18,8)), 17) AS DECIMAL(28,17)) END DESC, t_dat, article_id) AS most_exp_article_id
FROM tx GROUP BY ALL
