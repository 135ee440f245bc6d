WITH ${_customer_records},
lenient AS (
    SELECT * REPLACE (
        left(customer_id, 20) AS customer_id,
        CASE WHEN regexp_matches(join_text, '^(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)')
             THEN try_strptime(left(join_text, 10), ['%Y-%m-%d', '%Y/%m/%d'])::DATE END AS join_date)
    FROM customer_records WHERE error_reason IS NULL OR error_reason = 'Overlong customer_id'
),
winners AS (
    SELECT * FROM lenient QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_id DESC, source_row_num DESC) = 1
)
SELECT ${_customer_columns},
       CASE WHEN customer_id NOT IN (SELECT customer_id FROM customer_master) THEN 'inserted'
            WHEN customer_id IN (SELECT customer_id FROM winners) THEN 'updated' ELSE 'kept' END AS action
FROM (${_merged_master})
