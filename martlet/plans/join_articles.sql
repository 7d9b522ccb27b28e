-- August 2019 purchases with their product group.
SELECT p.t_dat, p.customer_id, p.article_id, p.price, a.product_group_name
FROM purchases p LEFT JOIN articles a
  ON a.article_id = CASE WHEN regexp_full_match(p.article_id, '[0-9]{1,10}') THEN CAST(p.article_id AS BIGINT) END
WHERE p.t_dat BETWEEN '2019-08-01' AND '2019-08-31'
