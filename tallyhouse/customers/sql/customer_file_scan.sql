WITH ${_customer_records}
SELECT * EXCLUDE (join_text) RENAME (points AS loyalty_points) FROM scanned
