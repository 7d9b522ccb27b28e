-- Every month with purchases and the month before it.
SELECT DISTINCT last_day(CAST(t_dat AS DATE)) AS part_date,
       CAST(date_trunc('month', CAST(t_dat AS DATE)) - INTERVAL 1 DAY AS DATE) AS previous_part_date
FROM purchases
