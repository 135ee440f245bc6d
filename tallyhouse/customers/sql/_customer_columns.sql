customer_id, customer_name, email, region, join_date, loyalty_points
