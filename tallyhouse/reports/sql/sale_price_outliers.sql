WITH medians AS (SELECT product_id, median(unit_price) AS median_price FROM fact_sales GROUP BY ALL HAVING count(*) >= 5)
SELECT transaction_id, product_id, unit_price, median_price, unit_price / median_price AS price_ratio, net_amount
FROM fact_sales JOIN medians USING (product_id)
WHERE median_price > 0 AND (unit_price > 3 * median_price OR 3 * unit_price < median_price)
