WITH latest_price_batch AS (
    SELECT batch_id FROM asset_prices
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'hydration_price')
    ORDER BY created_at DESC, batch_id DESC LIMIT 1
),
quote_side AS (
    SELECT symbol_key, price_usdt AS quote_price, batch_id AS quote_batch_id FROM (
        SELECT lower(symbol) AS symbol_key, price_usdt, batch_id,
               row_number() OVER (PARTITION BY lower(symbol) ORDER BY row_seq DESC) AS rn
        FROM asset_prices
        WHERE batch_id = (SELECT batch_id FROM latest_price_batch)
          AND price_usdt IS NOT NULL AND symbol IS NOT NULL AND symbol <> ''
    ) WHERE rn = 1
),
staking_side AS (
    SELECT symbol_key, CAST(price AS DOUBLE) AS staking_price, batch_id AS staking_batch_id FROM (
        SELECT lower(symbol) AS symbol_key, price, batch_id,
               row_number() OVER (PARTITION BY lower(symbol) ORDER BY created_at DESC, batch_id DESC, row_seq) AS rn
        FROM staking_assets
        WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'bifrost')
          AND price IS NOT NULL AND symbol IS NOT NULL AND symbol <> ''
    ) WHERE rn = 1
)
SELECT q.symbol_key, q.quote_price, s.staking_price, abs(q.quote_price - s.staking_price) AS abs_diff,
       CASE WHEN s.staking_price <> 0 THEN abs(q.quote_price - s.staking_price) / abs(s.staking_price) END AS rel_diff,
       q.quote_batch_id, s.staking_batch_id
FROM quote_side q JOIN staking_side s USING (symbol_key)
