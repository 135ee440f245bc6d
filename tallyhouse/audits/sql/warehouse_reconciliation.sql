SELECT strftime(coalesce(f.transaction_date, w.transaction_date), '%Y-%m') AS sales_month,
       count(*) FILTER (f.row_hash = w.row_hash) AS matching, count(*) FILTER (f.row_hash <> w.row_hash) AS differing,
       count(*) FILTER (w.row_hash IS NULL) AS store_only, count(*) FILTER (f.row_hash IS NULL) AS warehouse_only,
       coalesce(round(sum(f.net_amount::DECIMAL(28, 6)), 2), 0)::DOUBLE AS store_net,
       coalesce(round(sum(w.net_amount), 2), 0)::DOUBLE AS warehouse_net
FROM fact_sales f FULL JOIN wh_fact_sales w USING (transaction_id) GROUP BY 1
