WITH days AS (
    SELECT product_id, transaction_date::DATE AS day, unit_price AS price, sum(count(*)) OVER one_day AS sales
    FROM fact_sales GROUP BY 1, 2, 3 WINDOW one_day AS (PARTITION BY product_id, transaction_date::DATE)
    QUALIFY row_number() OVER (one_day ORDER BY count(*) DESC, unit_price) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day)
              - row_number() OVER (PARTITION BY product_id, price ORDER BY day) AS run
    FROM days
)
SELECT product_id, row_number() OVER periods AS period_no, min(day) AS valid_from, lead(min(day)) OVER periods AS valid_to,
       price, sum(sales)::BIGINT AS transactions
FROM runs GROUP BY product_id, price, run WINDOW periods AS (PARTITION BY product_id ORDER BY min(day))
