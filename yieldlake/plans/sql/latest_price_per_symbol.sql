WITH rows AS (
    SELECT lower(symbol) AS symbol_key, symbol, price, batch_id, created_at, row_seq
    FROM staking_assets
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'bifrost')
      AND price IS NOT NULL AND symbol IS NOT NULL AND symbol <> ''
)
SELECT symbol_key, symbol, price, batch_id, created_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY symbol_key ORDER BY created_at DESC, batch_id DESC, row_seq ASC) AS rn
    FROM rows
)
WHERE rn = 1
