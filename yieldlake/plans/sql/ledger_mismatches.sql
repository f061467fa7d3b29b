WITH facts AS (
    SELECT 'bifrost' AS collector, batch_id FROM site_metrics
    UNION ALL SELECT 'bifrost', batch_id FROM staking_assets
    UNION ALL SELECT 'hydration', batch_id FROM asset_yields
    UNION ALL SELECT 'hydration_price', batch_id FROM asset_prices
    UNION ALL SELECT 'moonbeam', batch_id FROM pool_metrics
),
counts AS (SELECT collector, batch_id, count(*) AS n FROM facts GROUP BY 1, 2),
ledger AS (SELECT DISTINCT feed AS collector, batch_id FROM batch_ledger)
SELECT c.collector, c.batch_id, 'uncommitted' AS kind, c.n AS fact_rows
FROM counts c WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.collector = c.collector AND l.batch_id = c.batch_id)
UNION ALL
SELECT l.collector, l.batch_id, 'empty', 0
FROM ledger l WHERE NOT EXISTS (SELECT 1 FROM counts c WHERE l.collector = c.collector AND l.batch_id = c.batch_id)
