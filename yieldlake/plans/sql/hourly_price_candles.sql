WITH per_batch AS (
    SELECT asset_id, batch_id, price_usdt AS price FROM (
        SELECT *, row_number() OVER (PARTITION BY asset_id, batch_id ORDER BY row_seq DESC) AS rn
        FROM asset_prices
        WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'hydration_price')
          AND price_usdt IS NOT NULL
    ) WHERE rn = 1
)
SELECT asset_id, make_timestamp((batch_id - batch_id % 3600) * 1000000) AS hour_start,
       arg_min(price, batch_id) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, batch_id) AS close, count(*) AS samples
FROM per_batch
GROUP BY 1, 2
