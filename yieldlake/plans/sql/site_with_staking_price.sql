WITH site AS (
    SELECT * FROM site_metrics
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'bifrost')
),
staking AS (
    SELECT * FROM staking_assets
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'bifrost')
),
chosen AS (
    SELECT batch_id FROM site
    WHERE batch_id IN (SELECT batch_id FROM staking)
    ORDER BY created_at DESC, batch_id DESC
    LIMIT 1
)
SELECT s.batch_id, s.row_seq, s.Asset, s.tvl, s.apy, s.apyBase, s.apyReward, k.price
FROM site s
LEFT JOIN staking k ON k.batch_id = s.batch_id AND lower(k.symbol) = lower(s.Asset)
WHERE s.batch_id = (SELECT batch_id FROM chosen)
