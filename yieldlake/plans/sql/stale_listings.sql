WITH items AS (
    SELECT 'site_metrics' AS table_name, batch_id, created_at, lower(Asset) AS item FROM site_metrics
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'bifrost')
      AND Asset IS NOT NULL AND lower(Asset) NOT IN ('tvl', 'addresses', 'revenue', 'bncprice')
      AND (apy IS NOT NULL OR apyBase IS NOT NULL OR apyReward IS NOT NULL)
    UNION ALL
    SELECT 'staking_assets', batch_id, created_at, lower(symbol) FROM staking_assets
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'bifrost')
    UNION ALL
    SELECT 'asset_yields', batch_id, created_at, asset_id FROM asset_yields
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'hydration')
    UNION ALL
    SELECT 'asset_prices', batch_id, created_at, asset_id FROM asset_prices
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'hydration_price')
    UNION ALL
    SELECT 'pool_metrics', batch_id, created_at, pool_id FROM pool_metrics
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'moonbeam')
),
batches AS (
    SELECT table_name, batch_id, max(created_at) AS created_at FROM items GROUP BY ALL
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY created_at DESC, batch_id DESC) AS pos
    FROM batches
),
pairs AS (
    SELECT l.table_name, l.batch_id AS latest_batch_id, p.batch_id AS previous_batch_id
    FROM ordered l JOIN ordered p ON l.table_name = p.table_name AND l.pos = 1 AND p.pos = 2
)
SELECT DISTINCT x.table_name, x.item, pr.previous_batch_id, pr.latest_batch_id
FROM pairs pr JOIN items x ON x.table_name = pr.table_name AND x.batch_id = pr.previous_batch_id
WHERE x.item IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM items y
      WHERE y.table_name = pr.table_name AND y.batch_id = pr.latest_batch_id AND y.item = x.item)
