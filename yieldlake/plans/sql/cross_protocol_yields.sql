WITH site AS (
    SELECT * FROM site_metrics
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'bifrost')
),
farm AS (
    SELECT * FROM asset_yields
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'hydration')
),
site_latest AS (
    SELECT * FROM site WHERE batch_id = (
        SELECT batch_id FROM site ORDER BY created_at DESC, batch_id DESC LIMIT 1)
),
farm_latest AS (
    SELECT * FROM farm WHERE batch_id = (
        SELECT batch_id FROM farm ORDER BY created_at DESC, batch_id DESC LIMIT 1)
)
SELECT s.Asset,
       s.tvl AS Bifrost_tvl, s.apy AS Bifrost_apy, s.apyBase AS Bifrost_apyBase,
       s.apyReward AS Bifrost_apyReward,
       f.asset_id AS Hydration_asset_id, f.symbol AS Hydration_symbol,
       f.farm_apr AS Hydration_farm_apr, f.pool_apr AS Hydration_pool_apr,
       f.total_apr AS Hydration_total_apr, f.tvl_usd AS Hydration_tvl_usd,
       f.volume_usd AS Hydration_volume_usd
FROM site_latest s
JOIN farm_latest f ON lower(s.Asset) = lower(f.symbol)
