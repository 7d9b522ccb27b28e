-- Most frequent product group per customer and month; ties to the lowest text.
WITH tx AS (
  SELECT CAST(t_dat AS DATE) AS t_dat, customer_id, article_id,
         CASE WHEN regexp_full_match(article_id, '[0-9]{1,10}') THEN CAST(article_id AS BIGINT) END AS article_key,
         CAST(price AS DECIMAL(20,17)) AS price, currency, current_exchange_rate
  FROM purchases 
),
g AS (SELECT last_day(tx.t_dat) AS part_date, tx.customer_id, a.product_group_name AS grp FROM tx LEFT JOIN articles a ON a.article_id = tx.article_key),
c AS (SELECT part_date, customer_id, grp, COUNT(*) AS n FROM g GROUP BY ALL)
SELECT part_date, customer_id, first(grp ORDER BY n DESC, grp) FILTER (WHERE grp IS NOT NULL) AS most_freq_product_group_name
FROM c GROUP BY part_date, customer_id
