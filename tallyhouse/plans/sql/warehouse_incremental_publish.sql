SELECT f.transaction_id, if(w.row_hash IS NULL, 'insert', 'update') AS action, f.transaction_date, f.row_hash,
       f.net_amount::DECIMAL(19, 4) AS net_amount, w.net_amount AS previous_net_amount,
       greatest(f.loaded_at, f.updated_at) AS changed_at
FROM fact_sales f LEFT JOIN wh_fact_sales w ON w.transaction_id = f.transaction_id
WHERE f.row_hash IS DISTINCT FROM w.row_hash
  AND greatest(f.loaded_at, f.updated_at)
      > (SELECT coalesce(max(greatest(loaded_at, updated_at)), '-infinity') FROM wh_fact_sales)
