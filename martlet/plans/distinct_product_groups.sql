-- Distinct product groups per customer and month.
WITH tx AS (
  SELECT CAST(t_dat AS DATE) AS t_dat, customer_id, article_id,
         CASE WHEN regexp_full_match(article_id, '[0-9]{1,10}') THEN CAST(article_id AS BIGINT) END AS article_key,
         CAST(price AS DECIMAL(20,17)) AS price, currency, current_exchange_rate
  FROM purchases 
)
SELECT last_day(tx.t_dat) AS part_date, tx.customer_id, CAST(COUNT(DISTINCT a.product_group_name) AS BIGINT) AS number_of_product_groups
FROM tx LEFT JOIN articles a ON a.article_id = tx.article_key GROUP BY ALL
