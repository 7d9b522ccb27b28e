-- Customers and spending in BYN per month of the first purchase and later month.
WITH tx AS (
  SELECT last_day(CAST(t_dat AS DATE)) AS part_date, customer_id,
         CASE WHEN currency = 'BYN' THEN CAST(price AS DECIMAL(28,17)) ELSE CAST(round(CAST(price AS DECIMAL(20,17)) * CAST(NULLIF(regexp_extract(upper(current_exchange_rate), '[''"]BYN[''"]\s*:\s*[''"]?([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(18,8)), 17) AS DECIMAL(28,17)) END AS dm_price
  FROM purchases WHERE t_dat >= '2018-09-01'
),
cohorts AS (SELECT customer_id, min(part_date) AS cohort_date FROM tx GROUP BY customer_id),
sizes AS (SELECT cohort_date, CAST(COUNT(*) AS BIGINT) AS cohort_customers FROM cohorts GROUP BY cohort_date)
SELECT cohort_date, part_date, cohort_customers, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS active_customers,
       CAST(SUM(dm_price) AS DECIMAL(38,17)) AS transaction_amount
FROM tx JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_date)
GROUP BY cohort_date, part_date, cohort_customers
