-- Offer flag of every stored loyalty row at level 3.
SELECT s.dm_currency, s.part_date, s.customer_id,
       CAST(CASE WHEN s.loyal_months_nr >= 3 AND m.club_member_status = 'ACTIVE'
                  AND m.fashion_news_frequency = 'Regularly' THEN 1 ELSE 0 END AS INT) AS offer
FROM mart_store s LEFT JOIN members m ON m.customer_id = s.customer_id
WHERE s.mart = 'loyalty'
