WITH best AS (
    SELECT product_id, product_name, row_number() OVER (ORDER BY sum(net_amount) DESC, product_id) AS position,
           sum(net_amount)::DECIMAL(29, 4) AS revenue
    FROM wh_fact_sales JOIN dim_product USING (product_id)
    GROUP BY product_id, product_name ORDER BY position LIMIT 5
)
SELECT *, 100 * revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS share_of_top_pct,
       100 * revenue::DOUBLE / (SELECT nullif(sum(net_amount), 0) FROM wh_fact_sales)::DOUBLE AS share_of_all_pct
FROM best
