transaction_id, customer_id, product_id, try_cast(quantity AS INTEGER) AS quantity,
try_cast(unit_price AS DECIMAL(19, 4)) AS unit_price, try_cast(discount AS DECIMAL(9, 6)) AS discount,
try_cast(gross_amount AS DECIMAL(19, 4)) AS gross_amount, try_cast(discount_amount AS DECIMAL(19, 4)) AS discount_amount,
try_cast(net_amount AS DECIMAL(19, 4)) AS net_amount, transaction_date, region, row_hash
