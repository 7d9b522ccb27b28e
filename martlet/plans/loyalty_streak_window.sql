-- True purchase streak of every customer and month from September 2018 on.
WITH pres AS (
  SELECT DISTINCT customer_id, last_day(CAST(t_dat AS DATE)) AS part_date,
         year(CAST(t_dat AS DATE)) * 12 + month(CAST(t_dat AS DATE)) AS idx
  FROM purchases WHERE t_dat >= '2018-09-01'
), isl AS (
  SELECT *, idx - row_number() OVER (PARTITION BY customer_id ORDER BY idx) AS g FROM pres
)
SELECT part_date, customer_id, CAST(row_number() OVER (PARTITION BY customer_id, g ORDER BY idx) AS INT) AS loyal_months_nr
FROM isl
