store_facts AS (SELECT * FROM fact_sales),
store_products AS (SELECT * FROM dim_product),
store_customers AS (SELECT * FROM dim_customer)
