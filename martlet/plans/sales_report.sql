-- Amount in BYN, articles and customers per month, age group and product group, with all subtotals.
WITH tx AS (
  SELECT last_day(CAST(t_dat AS DATE)) AS part_date, p.customer_id, a.product_group_name,
         CASE WHEN m.customer_id IS NULL THEN NULL WHEN m.age IS NULL OR m.age < 23 THEN 'S' WHEN m.age > 59 THEN 'R' ELSE 'A' END AS age_group,
         CASE WHEN currency = 'BYN' THEN CAST(price AS DECIMAL(28,17)) ELSE CAST(round(CAST(price AS DECIMAL(20,17)) * CAST(NULLIF(regexp_extract(upper(current_exchange_rate), '[''"]BYN[''"]\s*:\s*[''"]?([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(18,8)), 17) AS DECIMAL(28,17)) END AS dm_price
  FROM purchases p LEFT JOIN articles a ON TRY_CAST(p.article_id AS BIGINT) = a.article_id LEFT JOIN members m ON p.customer_id = m.customer_id
  WHERE t_dat >= '2018-09-01'
)
SELECT part_date, age_group, product_group_name, GROUPING(part_date) = 1, GROUPING(age_group) = 1, GROUPING(product_group_name) = 1,
       CAST(SUM(dm_price) AS DECIMAL(38,17)), CAST(COUNT(*) AS BIGINT), CAST(COUNT(DISTINCT customer_id) AS BIGINT)
FROM tx GROUP BY CUBE (part_date, age_group, product_group_name)
