WITH ${_customer_records},
winners AS (SELECT * FROM last_valid)
${_merged_master}
