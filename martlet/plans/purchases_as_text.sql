-- Every purchases row, text columns as written (no load time).
SELECT t_dat, customer_id, article_id, price, sales_channel_id, currency, current_exchange_rate FROM purchases
