-- Purchase columns the marts use, typed, for August 2019.
WITH tx AS (
  SELECT CAST(t_dat AS DATE) AS t_dat, customer_id, article_id,
         CASE WHEN regexp_full_match(article_id, '[0-9]{1,10}') THEN CAST(article_id AS BIGINT) END AS article_key,
         CAST(price AS DECIMAL(20,17)) AS price, currency, current_exchange_rate
  FROM purchases WHERE t_dat BETWEEN '2019-08-01' AND '2019-08-31'
)
SELECT t_dat, customer_id, article_id, article_key, CAST(price AS DECIMAL(27,17)) AS price, currency, current_exchange_rate FROM tx
