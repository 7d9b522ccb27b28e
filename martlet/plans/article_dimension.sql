-- Article dimension as the marts use it.
SELECT article_id, product_group_name FROM articles
