SELECT batch_id, asset_id, price FROM (
    SELECT batch_id, asset_id,
           CASE WHEN asset_id = '10' THEN 1.0 ELSE amount_out / 1000000.0 END AS price,
           row_number() OVER (PARTITION BY batch_id, asset_id ORDER BY row_seq DESC) AS rn
    FROM raw_quotes
    WHERE asset_id = '10' OR (amount_out IS NOT NULL AND NOT isnan(amount_out) AND amount_out > 0)
) WHERE rn = 1
