WITH ${_sales_changes}
SELECT date_trunc('month', transaction_date)::DATE AS month, region, product_id, net_amount > 1000 AS is_high_value,
       count(*) AS transactions, sum(quantity)::BIGINT AS quantity, sum(discount) AS discounts,
       sum(gross_amount) AS gross_amount, sum(discount_amount) AS discount_amount, sum(net_amount) AS net_amount
FROM loaded GROUP BY ALL
