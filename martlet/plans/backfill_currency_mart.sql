-- Months a USD currency run for August 2019 builds (July is stored): June and August.
WITH tx AS (
  SELECT CAST(t_dat AS DATE) AS t_dat, customer_id, article_id,
         CASE WHEN regexp_full_match(article_id, '[0-9]{1,10}') THEN CAST(article_id AS BIGINT) END AS article_key,
         CAST(price AS DECIMAL(20,17)) AS price, currency, current_exchange_rate
  FROM purchases WHERE (t_dat BETWEEN '2019-06-01' AND '2019-06-30') OR (t_dat BETWEEN '2019-08-01' AND '2019-08-31')
),
rows AS (
  SELECT last_day(tx.t_dat) AS part_date, tx.customer_id, tx.article_id, tx.t_dat,
         CASE WHEN currency = 'USD' THEN CAST(price AS DECIMAL(28,17)) ELSE CAST(round(price * CAST(NULLIF(regexp_extract(upper(current_exchange_rate), '[''"]USD[''"]\s*:\s*[''"]?([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(18,8)), 17) AS DECIMAL(28,17)) END AS dm_price, a.product_group_name AS grp
  FROM tx LEFT JOIN articles a ON a.article_id = tx.article_key
),
agg AS (
  SELECT part_date, customer_id, CAST(SUM(dm_price) AS DECIMAL(38,17)) AS transaction_amount,
         first(article_id ORDER BY dm_price DESC, t_dat, article_id) AS most_exp_article_id,
         CAST(COUNT(*) AS BIGINT) AS number_of_articles,
         CAST(COUNT(DISTINCT grp) AS BIGINT) AS number_of_product_groups
  FROM rows GROUP BY part_date, customer_id
)
SELECT agg.part_date, agg.customer_id, CASE WHEN m.customer_id IS NULL THEN NULL WHEN m.age IS NULL OR m.age < 23 THEN 'S' WHEN m.age > 59 THEN 'R' ELSE 'A' END AS customer_group_by_age, transaction_amount,
       most_exp_article_id, number_of_articles, number_of_product_groups, 'USD' AS dm_currency
FROM agg LEFT JOIN members m ON m.customer_id = agg.customer_id
WHERE agg.part_date NOT IN (SELECT part_date FROM mart_store WHERE mart = 'currency' AND dm_currency = 'USD')
   OR agg.part_date = DATE '2019-08-31'
