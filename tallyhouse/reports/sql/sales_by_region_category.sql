SELECT region, category, count(*) AS transactions, sum(quantity)::BIGINT AS units_sold, ${_net_total} AS total_sales
FROM fact_sales JOIN dim_product USING (product_id)
GROUP BY region, category ORDER BY region, total_sales DESC, category
