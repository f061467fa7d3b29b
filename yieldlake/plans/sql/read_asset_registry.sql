SELECT DISTINCT line_no, asset_id,
       CASE WHEN symbol = 'N/A' OR symbol = '' THEN NULL ELSE symbol END AS symbol
FROM asset_registry
