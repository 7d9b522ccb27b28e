-- Cold-start loyalty mart for August 2019 in BYN at level 4.
WITH tx AS (
  SELECT CAST(t_dat AS DATE) AS t_dat, customer_id, article_id,
         CASE WHEN regexp_full_match(article_id, '[0-9]{1,10}') THEN CAST(article_id AS BIGINT) END AS article_key,
         CAST(price AS DECIMAL(20,17)) AS price, currency, current_exchange_rate
  FROM purchases WHERE t_dat BETWEEN '2019-08-01' AND '2019-08-31'
),
rows AS (
  SELECT DATE '2019-08-31' AS part_date, tx.customer_id, tx.article_id, tx.t_dat,
         CASE WHEN currency = 'BYN' THEN CAST(price AS DECIMAL(28,17)) ELSE CAST(round(price * CAST(NULLIF(regexp_extract(upper(current_exchange_rate), '[''"]BYN[''"]\s*:\s*[''"]?([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(18,8)), 17) AS DECIMAL(28,17)) END AS dm_price, a.product_group_name AS grp
  FROM tx LEFT JOIN articles a ON a.article_id = tx.article_key
),
agg AS (
  SELECT part_date, customer_id, CAST(SUM(dm_price) AS DECIMAL(38,17)) AS transaction_amount,
         first(article_id ORDER BY dm_price DESC, t_dat, article_id) AS most_exp_article_id,
         CAST(COUNT(*) AS BIGINT) AS number_of_articles,
         CAST(COUNT(DISTINCT grp) AS BIGINT) AS number_of_product_groups
  FROM rows GROUP BY part_date, customer_id
),
fav AS (
  SELECT part_date, customer_id, first(grp ORDER BY n DESC, grp) AS most_freq_product_group_name
  FROM (SELECT part_date, customer_id, grp, COUNT(*) AS n FROM rows WHERE grp IS NOT NULL GROUP BY ALL)
  GROUP BY part_date, customer_id
),
pres AS (
  SELECT DISTINCT customer_id, last_day(CAST(t_dat AS DATE)) AS part_date,
         year(CAST(t_dat AS DATE)) * 12 + month(CAST(t_dat AS DATE)) AS idx
  FROM purchases WHERE t_dat BETWEEN '2019-05-01' AND '2019-08-31'
),
isl AS (
  SELECT customer_id, part_date, idx, idx - row_number() OVER (PARTITION BY customer_id ORDER BY idx) AS g FROM pres
),
streak AS (
  SELECT customer_id, part_date,
         CAST(row_number() OVER (PARTITION BY customer_id, g ORDER BY idx) AS INT) AS loyal_months_nr
  FROM isl
)
SELECT agg.part_date, agg.customer_id, CASE WHEN m.customer_id IS NULL THEN NULL WHEN m.age IS NULL OR m.age < 23 THEN 'S' WHEN m.age > 59 THEN 'R' ELSE 'A' END AS customer_group_by_age, transaction_amount, 'BYN' AS dm_currency,
       most_exp_article_id, number_of_articles, number_of_product_groups, fav.most_freq_product_group_name,
       CAST(COALESCE(s.loyal_months_nr, 0) AS INT) AS loyal_months_nr,
       CAST(CASE WHEN CAST(COALESCE(s.loyal_months_nr, 0) AS INT) >= 4 THEN 1 ELSE 0 END AS INT) AS customer_loyality,
       CAST(CASE WHEN CAST(COALESCE(s.loyal_months_nr, 0) AS INT) >= 4 AND m.club_member_status = 'ACTIVE'
                  AND m.fashion_news_frequency = 'Regularly' THEN 1 ELSE 0 END AS INT) AS offer
FROM agg
LEFT JOIN members m ON m.customer_id = agg.customer_id
LEFT JOIN fav ON fav.part_date = agg.part_date AND fav.customer_id = agg.customer_id
LEFT JOIN streak s ON s.part_date = agg.part_date AND s.customer_id = agg.customer_id
