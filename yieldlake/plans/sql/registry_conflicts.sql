WITH r AS (
    SELECT DISTINCT line_no, asset_id,
           CASE WHEN symbol = 'N/A' OR symbol = '' THEN NULL ELSE symbol END AS symbol
    FROM asset_registry
)
SELECT 'id' AS kind, CAST(asset_id AS VARCHAR) AS value, count(*) AS count
FROM r GROUP BY asset_id HAVING count(*) > 1
UNION ALL
SELECT 'symbol', lower(symbol), count(DISTINCT asset_id)
FROM r WHERE symbol IS NOT NULL GROUP BY lower(symbol) HAVING count(DISTINCT asset_id) > 1
