SELECT region, count(*) AS customers, sum(loyalty_points)::BIGINT AS total_points,
       100 * total_points::DOUBLE / nullif(sum(total_points) OVER (), 0) AS points_share_pct
FROM customer_master GROUP BY region
