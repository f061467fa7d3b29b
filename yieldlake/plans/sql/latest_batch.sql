WITH committed AS (
    SELECT 'site_metrics' AS table_name, batch_id, created_at FROM site_metrics
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'bifrost')
    UNION ALL
    SELECT 'staking_assets', batch_id, created_at FROM staking_assets
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'bifrost')
    UNION ALL
    SELECT 'asset_yields', batch_id, created_at FROM asset_yields
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'hydration')
    UNION ALL
    SELECT 'asset_prices', batch_id, created_at FROM asset_prices
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'hydration_price')
    UNION ALL
    SELECT 'pool_metrics', batch_id, created_at FROM pool_metrics
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'moonbeam')
)
SELECT table_name, batch_id, created_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY created_at DESC, batch_id DESC) AS rn
    FROM committed
)
WHERE rn = 1
