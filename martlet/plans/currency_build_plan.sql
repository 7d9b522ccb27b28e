-- Months a USD currency run for August 2019 builds: August plus the unstored of June and July.
SELECT part_date FROM (VALUES (DATE '2019-06-30'), (DATE '2019-07-31')) v(part_date)
WHERE part_date >= DATE '2018-09-30'
  AND part_date NOT IN (SELECT part_date FROM mart_store WHERE mart = 'currency' AND dm_currency = 'USD')
UNION ALL SELECT DATE '2019-08-31'
