WITH customers AS (
    SELECT *, email IS NOT NULL AND count(*) OVER (PARTITION BY lower(email)) > 1 AS shares,
           'Unknown' IN (customer_name, region) OR email IS NULL OR join_date IS NULL AS has_gap
    FROM customer_master
)
SELECT region, count(*) AS customers, count(*) FILTER (customer_name = 'Unknown') AS unknown_name,
       count(*) - count(email) AS no_email, count(*) - count(join_date) AS no_join_date,
       count(*) FILTER (shares) AS shared_email, count(*) FILTER (has_gap) AS incomplete,
       coalesce(sum(loyalty_points) FILTER (has_gap), 0)::BIGINT AS incomplete_points
FROM customers GROUP BY region
