SELECT DISTINCT batch_id, row_seq, asset_id,
       CASE WHEN tvl_usd IS NULL OR volume_usd IS NULL THEN NULL
            WHEN tvl_usd <= 0 THEN 0.0
            ELSE volume_usd * 0.0025 * 365 / tvl_usd * 100 END AS fee_apr
FROM asset_yields
