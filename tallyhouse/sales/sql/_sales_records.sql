-- flat: the fields as sent. sales_records: cleaned and judged. accepted: what a load takes.
documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM sales_feed
),
sent AS (
    SELECT *, list_transform(
        [doc ->> '$.product.price', doc ->> '$.quantity', doc ->> '$.discount'],
        lambda t: CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                        AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END) AS numbers
    FROM documents
),
flat AS (
    SELECT record_id, source_file, doc IS NOT NULL AS well_formed,
           doc ->> '$.transaction_id' AS transaction_id, doc ->> '$.customer_id' AS customer_id,
           doc ->> '$.product.id' AS product_id, doc ->> '$.product.name' AS product_name,
           doc ->> '$.product.category' AS product_category,
           numbers[1] AS product_price, numbers[2] AS quantity, numbers[3] AS discount,
           (doc ->> '$.discount') IS NOT NULL AS discount_sent,
           doc ->> '$.date' AS date_text, doc ->> '$.region' AS region, payload AS raw_payload
    FROM sent
),
trimmed AS (
    SELECT * EXCLUDE (transaction_id, customer_id, product_id, product_name, product_category, date_text, region),
           nullif(regexp_replace(
               COLUMNS('^(transaction_id|customer_id|product_id|product_name|product_category|date_text|region)$'),
               '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), '')
    FROM flat
),
laid_out AS (
    SELECT *, list_position(list_transform(
        ['\d{4}/\d\d?/\d\d? \d\d?:\d\d?:\d\d?', '\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?Z',
         '\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?', '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?',
         '\d\d?-\d\d?-\d{4}', '\d{4}-\d\d?-\d\d?'],
        lambda layout: regexp_full_match(date_text, layout)), true) AS date_layout
    FROM trimmed
),
cleaned AS (
    SELECT * REPLACE (
               upper(customer_id) AS customer_id, upper(product_id) AS product_id,
               CASE WHEN lower(region) IN ('north', 'south', 'east', 'west')
                    THEN upper(region[1]) || lower(region[2:]) END AS region,
               CASE WHEN discount_sent THEN discount ELSE 0 END AS discount),
           CASE WHEN date_layout = 5 THEN try_strptime(date_text, '%m-%d-%Y')
                WHEN date_layout IS NOT NULL THEN try_strptime(
                    date_text, ['%Y/%m/%d %H:%M:%S', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
           END AS transaction_date,
           round_even(product_price * 100, 0) / 100 AS unit_price
    FROM laid_out
),
judged AS (
    SELECT *, nullif(concat_ws('; ',
        CASE WHEN transaction_id IS NULL THEN 'missing transaction_id' END,
        CASE WHEN customer_id IS NULL THEN 'missing customer_id' END,
        CASE WHEN product_id IS NULL THEN 'missing product_id' END,
        CASE WHEN product_name IS NULL THEN 'missing product_name' END,
        CASE WHEN product_category IS NULL THEN 'missing product_category' END,
        CASE WHEN coalesce(unit_price, 0) <= 0 THEN 'invalid price (null or <= 0)' END,
        CASE WHEN coalesce(quantity, 0) <= 0 THEN 'invalid quantity (null or <= 0)' END,
        CASE WHEN quantity <> floor(quantity) THEN 'non-integer quantity' END,
        CASE WHEN coalesce(discount, -1) NOT BETWEEN 0 AND 1 THEN 'invalid discount (not 0-1)' END,
        CASE WHEN transaction_date IS NULL THEN 'unparseable date' END,
        CASE WHEN region IS NULL THEN 'invalid region' END), '') AS broken_rules
    FROM cleaned
),
sales_records AS MATERIALIZED (
    SELECT *, broken_rules IS NULL AS valid,
           coalesce(broken_rules, CASE
               WHEN record_id > min(record_id) FILTER (broken_rules IS NULL) OVER (PARTITION BY source_file, transaction_id)
               THEN 'duplicate transaction_id within file' END) AS reject_reason,
           round_even(quantity * unit_price * 100, 0) / 100 AS gross_amount,
           round_even(gross_amount * discount * 100, 0) / 100 AS discount_amount,
           round_even((gross_amount - discount_amount) * 100, 0) / 100 AS net_amount,
           to_json([customer_id, product_id, product_name, product_category, printf('%.0f', quantity),
                    printf('%.2f', unit_price), printf('%.4f', discount),
                    strftime(transaction_date, '%Y-%m-%d %H:%M:%S'), region])::VARCHAR AS content,
           -- DuckDB writes the hex digits of an escape in upper case.
           sha256(array_to_string(list_transform(regexp_extract_all(content, '\\u....|\\.|[^\\]+'),
                                                 lambda piece: if(piece[1] = '\', lower(piece), piece)), '')) AS row_hash
    FROM judged
),
accepted AS (
    SELECT record_id, source_file, product_name, product_category, transaction_id, customer_id, product_id,
           quantity::BIGINT AS quantity, unit_price, discount, gross_amount, discount_amount, net_amount,
           transaction_date, region, row_hash
    FROM sales_records WHERE reject_reason IS NULL
)
