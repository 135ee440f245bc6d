SELECT region, round(100 * avg(discount), 2) AS avg_discount_pct,
       round(100 * sum(discount_amount) / nullif(sum(gross_amount), 0), 2) AS value_weighted_discount_pct
FROM fact_sales GROUP BY region ORDER BY avg_discount_pct DESC, region
