-- Purchases of each stored month that reached the warehouse after the month was written.
WITH idx AS (SELECT mart, dm_currency, part_date, max(written_at) AS written_at FROM mart_store GROUP BY ALL)
SELECT idx.mart, idx.dm_currency, idx.part_date, idx.written_at,
       CAST(COUNT(p.t_dat) AS BIGINT) AS late_rows
FROM idx LEFT JOIN purchases p
  ON last_day(CAST(p.t_dat AS DATE)) = idx.part_date AND p.loaded_at > idx.written_at
GROUP BY ALL
