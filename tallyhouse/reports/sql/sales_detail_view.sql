SELECT transaction_id, transaction_date, region, customer_id, product_id, product_name, category,
       quantity, unit_price, discount, gross_amount, net_amount AS total_value
FROM fact_sales JOIN dim_product USING (product_id) JOIN dim_customer USING (customer_id)
