WITH winners AS (
    SELECT * FROM customer_staging WHERE run_id = (SELECT max(run_id) FROM customer_staging)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY source_row_num DESC, customer_name DESC, email DESC NULLS LAST, region DESC,
                 join_date DESC NULLS LAST, loyalty_points DESC) = 1
)
${_merged_master}
