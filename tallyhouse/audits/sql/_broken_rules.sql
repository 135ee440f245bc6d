-- The rules that a fact breaks, but for the customer rule, whose dimension differs by table.
CASE WHEN count(*) OVER (PARTITION BY transaction_id) > 1 THEN 'unique_key' END,
CASE WHEN quantity <= 0 THEN 'quantity' END,
CASE WHEN unit_price <= 0 THEN 'unit_price' END,
CASE WHEN discount < 0 OR discount > 1 THEN 'discount' END,
CASE WHEN region NOT IN ('North', 'South', 'East', 'West') THEN 'region' END,
CASE WHEN abs(gross_amount - quantity * unit_price) > 0.005 THEN 'gross_amount' END,
CASE WHEN abs(net_amount - (gross_amount - discount_amount)) > 0.005 THEN 'net_amount' END,
CASE WHEN product_id NOT IN (SELECT product_id FROM dim_product) THEN 'product' END
