-- Currency store after rebuilding every stored month with purchases loaded after it was written.
WITH idx AS (
  SELECT dm_currency, part_date, max(written_at) AS written_at FROM mart_store WHERE mart = 'currency' GROUP BY ALL
), stale AS (
  SELECT idx.dm_currency, idx.part_date FROM idx JOIN purchases p
    ON last_day(CAST(p.t_dat AS DATE)) = idx.part_date AND p.loaded_at > idx.written_at
  GROUP BY ALL
), tx AS (
  SELECT CAST(p.t_dat AS DATE) AS t_dat, p.customer_id, p.article_id,
         CASE WHEN regexp_full_match(p.article_id, '[0-9]{1,10}') THEN CAST(p.article_id AS BIGINT) END AS article_key,
         CAST(p.price AS DECIMAL(20,17)) AS price, p.currency, p.current_exchange_rate, s.dm_currency,
         last_day(CAST(p.t_dat AS DATE)) AS part_date
  FROM purchases p JOIN stale s ON s.part_date = last_day(CAST(p.t_dat AS DATE))
), rebuilt AS (
  SELECT DISTINCT dm_currency, part_date, customer_id FROM tx
)
SELECT dm_currency, part_date, customer_id, true AS refreshed FROM rebuilt
UNION ALL
SELECT m.dm_currency, m.part_date, m.customer_id, false AS refreshed FROM mart_store m
WHERE m.mart = 'currency' AND NOT EXISTS (SELECT 1 FROM stale s WHERE s.dm_currency = m.dm_currency AND s.part_date = m.part_date)
