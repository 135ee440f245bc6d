transaction_id, customer_id, product_id, quantity, unit_price, discount,
gross_amount, discount_amount, net_amount, transaction_date, region, row_hash
