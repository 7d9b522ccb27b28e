-- Streaks of three months or more that ended before the last month with purchases, and when their customers came back.
WITH m AS (SELECT DISTINCT customer_id, last_day(CAST(t_dat AS DATE)) AS d FROM purchases WHERE t_dat >= '2018-09-01'),
n AS (SELECT *, year(d) * 12 + month(d) - row_number() OVER (PARTITION BY customer_id ORDER BY d) AS run FROM m),
s AS (SELECT customer_id, max(d) AS last_d, COUNT(*) AS k FROM n GROUP BY customer_id, run)
SELECT customer_id, last_d, CAST(k AS INTEGER), (SELECT min(d) FROM m WHERE m.customer_id = s.customer_id AND d > last_d)
FROM s WHERE k >= 3 AND last_d < (SELECT max(d) FROM m)
