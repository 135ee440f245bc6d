WITH ${_sales_records},
fields AS (
    SELECT record_id, source_file, field.key AS path, field.type FROM documents, json_each(doc) field
    UNION ALL
    SELECT record_id, source_file, 'product.' || field.key, field.type
    FROM (SELECT *, doc -> '$.product' AS product FROM documents WHERE json_type(doc, '$.product') = 'OBJECT'),
         json_each(product) field
),
counted AS (
    SELECT source_file, path,
           CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type) END AS json_type,
           count(DISTINCT record_id) AS records
    FROM fields GROUP BY ALL
)
SELECT *, path IN ('transaction_id', 'customer_id', 'product', 'product.id', 'product.name', 'product.category',
                   'product.price', 'quantity', 'discount', 'date', 'region') AS expected,
       min(source_file) OVER (PARTITION BY path, json_type) AS first_file
FROM counted
