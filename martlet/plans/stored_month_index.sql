-- Stored mart months with their size and latest write time.
SELECT mart, dm_currency, part_date, CAST(COUNT(*) AS BIGINT) AS customers, max(written_at) AS written_at
FROM mart_store GROUP BY ALL
