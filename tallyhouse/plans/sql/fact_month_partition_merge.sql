WITH ${_sales_changes},
paths AS (
    SELECT strftime(f.transaction_date, '%Y-%m') AS was_in, strftime(l.transaction_date, '%Y-%m') AS is_in,
           f.row_hash <> l.row_hash AS rehashed
    FROM loaded l LEFT JOIN fact_sales f USING (transaction_id)
),
months AS (SELECT is_in AS sales_month FROM paths UNION SELECT was_in FROM paths WHERE was_in IS NOT NULL)
SELECT sales_month, count(*) FILTER (was_in = sales_month) AS rows_before, count(*) FILTER (was_in IS NULL) AS added,
       count(*) FILTER (was_in <> sales_month) AS moved_in, count(*) FILTER (is_in <> sales_month) AS moved_out,
       count(*) FILTER (was_in = is_in AND rehashed) AS corrected, count(*) FILTER (is_in = sales_month) AS rows_after
FROM months JOIN paths ON sales_month = was_in OR sales_month = is_in
GROUP BY sales_month
