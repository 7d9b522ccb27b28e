-- Rows of every month a USD loyalty run for September 2019 at level 4 builds, streaks seeded from the newest stored month.
WITH tx AS (
  SELECT CAST(t_dat AS DATE) AS t_dat, customer_id, article_id,
         CASE WHEN regexp_full_match(article_id, '[0-9]{1,10}') THEN CAST(article_id AS BIGINT) END AS article_key,
         CAST(price AS DECIMAL(20,17)) AS price, currency, current_exchange_rate
  FROM purchases WHERE t_dat BETWEEN '2019-06-01' AND '2019-09-30'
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
),
seed AS (
  SELECT max(part_date) AS s FROM mart_store
  WHERE mart = 'loyalty' AND dm_currency = 'USD'
    AND part_date IN (DATE '2019-08-31', DATE '2019-07-31', DATE '2019-06-30') AND part_date >= DATE '2018-09-30'
), months AS (
  SELECT CAST(last_day(m) AS DATE) AS part_date FROM seed,
    generate_series(COALESCE(CAST(date_trunc('month', s) + INTERVAL 1 MONTH AS DATE),
                             greatest(DATE '2019-06-01', DATE '2018-09-01')),
                    DATE '2019-09-01', INTERVAL 1 MONTH) g(m)
), plan AS (
  SELECT part_date,
         CAST(4 - ((year(DATE '2019-09-30') * 12 + month(DATE '2019-09-30')) - (year(part_date) * 12 + month(part_date))) AS INT) AS level,
         (SELECT s FROM seed) AS seed_part_date
  FROM months
),
fav AS (
  SELECT part_date, customer_id, first(grp ORDER BY n DESC, grp) AS most_freq_product_group_name
  FROM (SELECT part_date, customer_id, grp, COUNT(*) AS n FROM rows WHERE grp IS NOT NULL GROUP BY ALL)
  GROUP BY part_date, customer_id
),
built AS (
  SELECT agg.*, year(agg.part_date) * 12 + month(agg.part_date) AS idx
  FROM agg WHERE agg.part_date IN (SELECT part_date FROM plan)
),
isl AS (
  SELECT *, idx - row_number() OVER (PARTITION BY customer_id ORDER BY idx) AS g FROM built
),
runs AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id, g ORDER BY idx) AS INT) AS run_len,
         min(idx) OVER (PARTITION BY customer_id, g) AS run_start FROM isl
),
seed_rows AS (
  SELECT DISTINCT customer_id, loyal_months_nr FROM mart_store
  WHERE mart = 'loyalty' AND dm_currency = 'USD' AND part_date = (SELECT s FROM seed)
),
streak AS (
  SELECT runs.*,
         CAST(run_len + CASE WHEN (SELECT s FROM seed) IS NOT NULL
                              AND run_start = year((SELECT s FROM seed)) * 12 + month((SELECT s FROM seed)) + 1
                             THEN COALESCE(sr.loyal_months_nr, 0) ELSE 0 END AS INT) AS loyal_months_nr
  FROM runs LEFT JOIN seed_rows sr ON sr.customer_id = runs.customer_id
)
SELECT s.part_date, s.customer_id, CASE WHEN m.customer_id IS NULL THEN NULL WHEN m.age IS NULL OR m.age < 23 THEN 'S' WHEN m.age > 59 THEN 'R' ELSE 'A' END AS customer_group_by_age, s.transaction_amount, 'USD' AS dm_currency,
       s.most_exp_article_id, s.number_of_articles, s.number_of_product_groups, fav.most_freq_product_group_name,
       s.loyal_months_nr,
       CAST(CASE WHEN s.loyal_months_nr >= plan.level THEN 1 ELSE 0 END AS INT) AS customer_loyality,
       CAST(CASE WHEN s.loyal_months_nr >= plan.level AND m.club_member_status = 'ACTIVE'
                  AND m.fashion_news_frequency = 'Regularly' THEN 1 ELSE 0 END AS INT) AS offer
FROM streak s
JOIN plan ON plan.part_date = s.part_date
LEFT JOIN members m ON m.customer_id = s.customer_id
LEFT JOIN fav ON fav.part_date = s.part_date AND fav.customer_id = s.customer_id
