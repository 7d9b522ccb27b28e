-- Purchase rows per month with unknown customers and uncatalogued articles.
WITH tx AS (
  SELECT CAST(t_dat AS DATE) AS t_dat, customer_id, article_id,
         CASE WHEN regexp_full_match(article_id, '[0-9]{1,10}') THEN CAST(article_id AS BIGINT) END AS article_key,
         CAST(price AS DECIMAL(20,17)) AS price, currency, current_exchange_rate
  FROM purchases 
)
SELECT last_day(tx.t_dat) AS part_date, CAST(COUNT(*) AS BIGINT) AS purchase_rows,
       CAST(COUNT(*) FILTER (WHERE m.customer_id IS NULL) AS BIGINT) AS unknown_customer_rows,
       CAST(COUNT(*) FILTER (WHERE a.article_id IS NULL) AS BIGINT) AS unknown_article_rows
FROM tx LEFT JOIN members m ON m.customer_id = tx.customer_id LEFT JOIN articles a ON a.article_id = tx.article_key
GROUP BY ALL
