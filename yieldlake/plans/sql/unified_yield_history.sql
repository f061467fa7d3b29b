SELECT 'hydration_data' AS source, 'hydration' AS chain,
       CASE WHEN symbol IS NULL THEN NULL ELSE json_object('symbol', symbol)::VARCHAR END AS symbol,
       TRY_CAST(CAST(farm_apr AS VARCHAR) AS DECIMAL(38,18)) AS farm_apy,
       TRY_CAST(CAST(pool_apr AS VARCHAR) AS DECIMAL(38,18)) AS pool_apy,
       TRY_CAST(CAST(total_apr AS VARCHAR) AS DECIMAL(38,18)) AS apy,
       TRY_CAST(CAST(tvl_usd AS VARCHAR) AS DECIMAL(38,18)) AS tvl,
       TRY_CAST(CAST(volume_usd AS VARCHAR) AS DECIMAL(38,18)) AS volume,
       CAST(NULL AS BIGINT) AS tx, batch_id, created_at
FROM asset_yields
WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'hydration')
UNION ALL
SELECT 'pool_data', 'moonbeam',
       json_object('symbol', token0_symbol, 'token1_symbol', token1_symbol)::VARCHAR,
       TRY_CAST(CAST(farming_apr AS VARCHAR) AS DECIMAL(38,18)),
       TRY_CAST(CAST(pools_apr AS VARCHAR) AS DECIMAL(38,18)),
       TRY_CAST(CAST(final_apr AS VARCHAR) AS DECIMAL(38,18)),
       NULL,
       TRY_CAST(CAST(volume_usd_24h AS VARCHAR) AS DECIMAL(38,18)),
       tx_count, batch_id, created_at
FROM pool_metrics
WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'moonbeam')
UNION ALL
SELECT 'Bifrost_site_table', 'bifrost',
       CASE WHEN Asset IS NULL OR Asset = '' THEN NULL ELSE json_object('symbol', Asset)::VARCHAR END,
       CAST(apyReward AS DECIMAL(38,18)), CAST(apyBase AS DECIMAL(38,18)),
       CAST(COALESCE(apy, apyBase + apyReward) AS DECIMAL(38,18)),
       CAST(tvl AS DECIMAL(38,18)), NULL, NULL, batch_id, created_at
FROM site_metrics
WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'bifrost')
  AND Asset IS NOT NULL
  AND lower(Asset) NOT IN ('tvl', 'addresses', 'revenue', 'bncprice')
  AND (apy IS NOT NULL OR apyBase IS NOT NULL OR apyReward IS NOT NULL)
