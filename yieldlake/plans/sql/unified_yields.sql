WITH site AS (
    SELECT * FROM site_metrics
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'bifrost')
),
staking AS (
    SELECT * FROM staking_assets
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'bifrost')
),
farm AS (
    SELECT * FROM asset_yields
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'hydration')
),
prices AS (
    SELECT * FROM asset_prices
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'hydration_price')
),
pools AS (
    SELECT * FROM pool_metrics
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'moonbeam')
),
farm_latest AS (
    SELECT * FROM farm WHERE batch_id = (SELECT batch_id FROM farm ORDER BY created_at DESC, batch_id DESC LIMIT 1)
),
pools_latest AS (
    SELECT * FROM pools WHERE batch_id = (SELECT batch_id FROM pools ORDER BY created_at DESC, batch_id DESC LIMIT 1)
),
prices_latest AS (
    SELECT * FROM prices WHERE batch_id = (SELECT batch_id FROM prices ORDER BY created_at DESC, batch_id DESC LIMIT 1)
),
primary_book AS (
    SELECT symbol_key, price FROM (
        SELECT lower(symbol) AS symbol_key, price_usdt AS price,
               row_number() OVER (PARTITION BY lower(symbol) ORDER BY row_seq DESC) AS rn
        FROM prices_latest
        WHERE price_usdt IS NOT NULL AND symbol IS NOT NULL AND symbol <> ''
    ) WHERE rn = 1
),
fallback_book AS (
    SELECT symbol_key, CAST(price AS DOUBLE) AS price FROM (
        SELECT lower(symbol) AS symbol_key, price,
               row_number() OVER (PARTITION BY lower(symbol) ORDER BY created_at DESC, batch_id DESC, row_seq) AS rn
        FROM staking
        WHERE price IS NOT NULL AND symbol IS NOT NULL AND symbol <> ''
    ) WHERE rn = 1 AND symbol_key NOT IN (SELECT symbol_key FROM primary_book)
),
book AS (SELECT * FROM primary_book UNION ALL SELECT * FROM fallback_book),
yield_rows AS (
    SELECT DISTINCT batch_id, row_seq, Asset, tvl, apy, apyBase, apyReward, created_at
    FROM site
    WHERE Asset IS NOT NULL
      AND lower(Asset) NOT IN ('tvl', 'addresses', 'revenue', 'bncprice')
      AND (apy IS NOT NULL OR apyBase IS NOT NULL OR apyReward IS NOT NULL)
),
site_latest AS (
    SELECT * FROM (
        SELECT *, rank() OVER (PARTITION BY lower(Asset) ORDER BY created_at DESC, batch_id DESC) AS rk
        FROM yield_rows
    ) WHERE rk = 1
)
SELECT 'hydration_data' AS source, 'hydration' AS chain,
       CASE WHEN f.symbol IS NULL THEN NULL ELSE json_object('symbol', f.symbol)::VARCHAR END AS symbol,
       TRY_CAST(CAST(f.farm_apr AS VARCHAR) AS DECIMAL(38,18)) AS farm_apy,
       TRY_CAST(CAST(f.pool_apr AS VARCHAR) AS DECIMAL(38,18)) AS pool_apy,
       TRY_CAST(CAST(f.total_apr AS VARCHAR) AS DECIMAL(38,18)) AS apy,
       TRY_CAST(CAST(f.tvl_usd AS VARCHAR) AS DECIMAL(38,18)) AS tvl,
       TRY_CAST(CAST(f.volume_usd AS VARCHAR) AS DECIMAL(38,18)) AS volume,
       CAST(NULL AS BIGINT) AS tx,
       TRY_CAST(CAST(b.price AS VARCHAR) AS DECIMAL(38,18)) AS price,
       f.batch_id, f.created_at
FROM farm_latest f LEFT JOIN book b ON b.symbol_key = lower(f.symbol)
UNION ALL
SELECT 'pool_data', 'moonbeam',
       json_object('symbol', p.token0_symbol, 'token1_symbol', p.token1_symbol)::VARCHAR,
       TRY_CAST(CAST(p.farming_apr AS VARCHAR) AS DECIMAL(38,18)),
       TRY_CAST(CAST(p.pools_apr AS VARCHAR) AS DECIMAL(38,18)),
       TRY_CAST(CAST(p.final_apr AS VARCHAR) AS DECIMAL(38,18)),
       NULL,
       TRY_CAST(CAST(p.volume_usd_24h AS VARCHAR) AS DECIMAL(38,18)),
       p.tx_count, NULL, p.batch_id, p.created_at
FROM pools_latest p
UNION ALL
SELECT 'Bifrost_site_table', 'bifrost',
       CASE WHEN s.Asset IS NULL OR s.Asset = '' THEN NULL ELSE json_object('symbol', s.Asset)::VARCHAR END,
       CAST(s.apyReward AS DECIMAL(38,18)),
       CAST(s.apyBase AS DECIMAL(38,18)),
       CAST(COALESCE(s.apy, s.apyBase + s.apyReward) AS DECIMAL(38,18)),
       CAST(s.tvl AS DECIMAL(38,18)),
       NULL, NULL,
       TRY_CAST(CAST(b.price AS VARCHAR) AS DECIMAL(38,18)),
       s.batch_id, s.created_at
FROM site_latest s LEFT JOIN book b ON b.symbol_key = lower(s.Asset)
