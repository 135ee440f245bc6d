WITH RECURSIVE contacts AS (
    SELECT customer_id, nullif(lower(trim(email, ' ')), '') AS address FROM customer_master
    UNION
    SELECT customer_id, nullif(lower(trim(email, ' ')), '') FROM customer_staging
),
hubs AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY address) AS hub FROM contacts WHERE address IS NOT NULL),
links AS (SELECT customer_id AS a, hub AS b FROM hubs UNION SELECT hub, customer_id FROM hubs),
reach(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM contacts
    UNION
    SELECT b, origin FROM reach JOIN links ON a = customer_id WHERE origin < b
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY customer_id
