-- Per stored mart month: stored customers, today's buyers, and customers only one side has.
WITH stored AS (SELECT DISTINCT mart, dm_currency, part_date, customer_id FROM mart_store),
entries AS (SELECT DISTINCT mart, dm_currency, part_date FROM mart_store),
buyers AS (
  SELECT DISTINCT e.mart, e.dm_currency, e.part_date, p.customer_id
  FROM purchases p JOIN entries e ON e.part_date = last_day(CAST(p.t_dat AS DATE))
)
SELECT COALESCE(s.mart, b.mart) AS mart, COALESCE(s.dm_currency, b.dm_currency) AS dm_currency,
       COALESCE(s.part_date, b.part_date) AS part_date,
       CAST(COUNT(s.customer_id) AS BIGINT) AS stored_customers,
       CAST(COUNT(b.customer_id) AS BIGINT) AS current_customers,
       CAST(COUNT(*) FILTER (WHERE b.customer_id IS NULL) AS BIGINT) AS only_stored,
       CAST(COUNT(*) FILTER (WHERE s.customer_id IS NULL) AS BIGINT) AS only_current
FROM stored s FULL OUTER JOIN buyers b
  ON s.mart = b.mart AND s.dm_currency = b.dm_currency AND s.part_date = b.part_date AND s.customer_id = b.customer_id
GROUP BY ALL
