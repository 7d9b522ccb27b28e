-- Months, levels and seed of a USD loyalty run for September 2019 at level 4.
WITH seed AS (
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
)
SELECT part_date, level, seed_part_date FROM plan
