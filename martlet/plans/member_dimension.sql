-- Customer dimension as the marts use it.
SELECT customer_id, CASE WHEN age IS NULL OR age < 23 THEN 'S' WHEN age > 59 THEN 'R' ELSE 'A' END AS customer_group_by_age,
       club_member_status, fashion_news_frequency
FROM members
