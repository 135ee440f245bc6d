round(sum(net_amount::DECIMAL(28, 6)), 2)::DOUBLE
