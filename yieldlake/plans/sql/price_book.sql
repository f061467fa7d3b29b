WITH latest_price_batch AS (
    SELECT batch_id FROM (
        SELECT batch_id, row_number() OVER (ORDER BY created_at DESC, batch_id DESC) AS rn
        FROM asset_prices
        WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'hydration_price')
    ) WHERE rn = 1
),
primary_rows AS (
    SELECT lower(symbol) AS symbol_key, price_usdt, row_seq
    FROM asset_prices
    WHERE batch_id = (SELECT batch_id FROM latest_price_batch)
      AND price_usdt IS NOT NULL AND symbol IS NOT NULL AND symbol <> ''
),
primary_book AS (
    SELECT symbol_key, price_usdt AS price, 'primary' AS origin FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol_key ORDER BY row_seq DESC) AS rn FROM primary_rows
    ) WHERE rn = 1
),
staking AS (
    SELECT lower(symbol) AS symbol_key, price, created_at, batch_id, row_seq
    FROM staking_assets
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'bifrost')
      AND price IS NOT NULL AND symbol IS NOT NULL AND symbol <> ''
),
fallback AS (
    SELECT symbol_key, CAST(price AS DOUBLE) AS price, 'fallback' AS origin FROM (
        SELECT *, row_number() OVER (
            PARTITION BY symbol_key ORDER BY created_at DESC, batch_id DESC, row_seq ASC) AS rn
        FROM staking
    ) WHERE rn = 1 AND symbol_key NOT IN (SELECT symbol_key FROM primary_book)
)
SELECT * FROM primary_book
UNION ALL
SELECT * FROM fallback
