-- Age band of every member.
SELECT customer_id, age, CASE WHEN age IS NULL OR age < 23 THEN 'S' WHEN age > 59 THEN 'R' ELSE 'A' END AS customer_group_by_age
FROM members
