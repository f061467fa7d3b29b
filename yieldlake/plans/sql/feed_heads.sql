WITH committed AS (
    SELECT 'bifrost' AS feed, batch_id, created_at FROM site_metrics
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'bifrost')
    UNION ALL
    SELECT 'hydration', batch_id, created_at FROM asset_yields
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'hydration')
    UNION ALL
    SELECT 'hydration_price', batch_id, created_at FROM asset_prices
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'hydration_price')
    UNION ALL
    SELECT 'moonbeam', batch_id, created_at FROM pool_metrics
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'moonbeam')
),
heads AS (
    SELECT feed, batch_id, created_at FROM (
        SELECT *, row_number() OVER (PARTITION BY feed ORDER BY created_at DESC, batch_id DESC) AS rn
        FROM committed
    ) WHERE rn = 1
),
feeds AS (
    SELECT * FROM (VALUES ('bifrost'), ('moonbeam'), ('hydration'), ('hydration_price')) AS t(feed)
)
SELECT f.feed, h.batch_id, h.created_at, (SELECT max(created_at) FROM heads) AS combined_created_at
FROM feeds f LEFT JOIN heads h ON h.feed = f.feed
