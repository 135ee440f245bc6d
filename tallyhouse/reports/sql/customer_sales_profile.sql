WITH buyers AS (
    SELECT customer_id, count(*) AS n, ${_net_total} AS net, max(transaction_date) AS last_sale FROM fact_sales GROUP BY customer_id
),
favourites AS (
    SELECT customer_id, category FROM fact_sales JOIN dim_product USING (product_id) GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1
)
SELECT customer_id, CASE WHEN n IS NULL THEN 'master_only' WHEN region IS NULL THEN 'sales_only' ELSE 'both' END AS coverage,
       region, loyalty_points, coalesce(n, 0) AS transactions, coalesce(net, 0) AS net_total, last_sale,
       (max(last_sale) OVER ())::DATE - last_sale::DATE AS days_since_last, category AS top_category
FROM customer_master FULL JOIN buyers USING (customer_id) LEFT JOIN favourites USING (customer_id)
