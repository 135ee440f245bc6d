SELECT product_id, product_name, category, sum(quantity)::BIGINT AS units_sold, ${_net_total} AS total_revenue,
       row_number() OVER (ORDER BY total_revenue DESC, product_id) AS position
FROM fact_sales JOIN dim_product USING (product_id)
GROUP BY product_id, product_name, category ORDER BY position LIMIT 5
