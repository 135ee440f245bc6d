SELECT 'region_category' AS report, region || '/' || category AS label, total_sales AS value FROM (${sales_by_region_category})
UNION ALL SELECT 'top_products', product_id, total_revenue FROM (${top_products_by_revenue})
UNION ALL SELECT 'monthly', sales_month, total_sales FROM (${monthly_sales_trend})
UNION ALL SELECT 'discount', region, avg_discount_pct FROM (${discount_by_region})
UNION ALL SELECT 'high_value', 'all', transactions_over_1000 FROM (${high_value_transaction_count})
UNION ALL SELECT 'high_value_region', region, transactions_over_1000 FROM (${high_value_by_region})
