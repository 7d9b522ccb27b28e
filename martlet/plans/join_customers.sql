-- Member attributes of every customer who bought in August 2019.
SELECT b.customer_id, CASE WHEN m.customer_id IS NULL THEN NULL WHEN m.age IS NULL OR m.age < 23 THEN 'S' WHEN m.age > 59 THEN 'R' ELSE 'A' END AS customer_group_by_age, m.club_member_status, m.fashion_news_frequency
FROM (SELECT DISTINCT customer_id FROM purchases WHERE t_dat BETWEEN '2019-08-01' AND '2019-08-31') b
LEFT JOIN members m ON m.customer_id = b.customer_id
