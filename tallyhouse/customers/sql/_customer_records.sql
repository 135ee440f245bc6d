-- files: whether each is readable. scanned: the records as sent. customer_records: cleaned and judged.
lists AS (
    SELECT file_id, CASE WHEN json_valid(file_text) THEN
                        CASE WHEN json_type(file_text) = 'ARRAY' THEN json_extract(file_text, '$[*]') END END AS items
    FROM customer_files
),
files AS (
    SELECT *, coalesce(len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0, false) AS readable
    FROM lists
),
items AS (SELECT file_id, generate_subscripts(items, 1) AS source_row_num, unnest(items) AS item FROM files WHERE readable),
scanned AS (
    SELECT file_id, source_row_num, item ->> 'customer_id' AS customer_id, item ->> 'customer_name' AS customer_name,
           item ->> 'email' AS email, item ->> 'region' AS region, item ->> 'join_date' AS join_text,
           CASE WHEN regexp_full_match(join_text, '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\dZ)?|\d{4}/\d\d/\d\d')
                THEN try_strptime(join_text, ['%Y-%m-%d', '%Y/%m/%d', '%Y-%m-%dT%H:%M:%SZ'])::DATE END AS join_date,
           CASE WHEN json_type(item, 'loyalty_points') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(item ->> 'loyalty_points' AS BIGINT) END AS points,
           (item ->> 'loyalty_points') IS NOT NULL AND points IS NULL AS points_invalid
    FROM items
),
tidied AS (
    SELECT * REPLACE (nullif(trim(customer_id, ' '), '') AS customer_id,
                      coalesce(left(nullif(trim(customer_name, ' '), ''), 100), 'Unknown') AS customer_name,
                      nullif(trim(email, ' '), '') AS email, coalesce(nullif(trim(region, ' '), ''), 'Unknown') AS region),
           coalesce(points, 0) AS loyalty_points
    FROM scanned
),
customer_records AS MATERIALIZED (
    SELECT *, CASE WHEN points_invalid THEN 'Invalid loyalty_points type/value'
                   WHEN customer_id IS NULL THEN 'Missing customer_id'
                   WHEN loyalty_points < 0 THEN 'Negative loyalty points'
                   WHEN length(email) > 254 OR email NOT LIKE '%@%' OR email LIKE '@%' OR email NOT LIKE '%.%' THEN 'Invalid email'
                   WHEN length(customer_id) > 20 THEN 'Overlong customer_id' END AS error_reason
    FROM tidied
),
last_valid AS (
    SELECT * FROM customer_records WHERE error_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_id DESC, source_row_num DESC) = 1
)
