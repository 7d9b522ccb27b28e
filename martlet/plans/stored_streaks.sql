-- Stored streaks of July 2019, loyalty mart, USD.
SELECT customer_id, loyal_months_nr FROM mart_store
WHERE mart = 'loyalty' AND dm_currency = 'USD' AND part_date = DATE '2019-07-31'
