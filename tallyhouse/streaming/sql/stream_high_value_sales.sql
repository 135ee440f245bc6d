SELECT transaction_id, transaction_date, f.region, net_amount, product_id, product_name, category,
       customer_id, customer_name, loyalty_points
FROM fact_sales f LEFT JOIN dim_product USING (product_id) LEFT JOIN customer_master USING (customer_id)
WHERE net_amount > 1000
