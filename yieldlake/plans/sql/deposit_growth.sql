WITH yields AS (
    SELECT asset_id, batch_id, total_apr
    FROM asset_yields
    WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'hydration')
    QUALIFY row_number() OVER (PARTITION BY asset_id, batch_id ORDER BY row_seq DESC) = 1
),
prices AS (
    SELECT asset_id, batch_id, price_usdt
    FROM asset_prices
    WHERE price_usdt > 0 AND batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'hydration_price')
    QUALIFY row_number() OVER (PARTITION BY asset_id, batch_id ORDER BY row_seq DESC) = 1
),
priced AS (
    SELECT y.*, p.price_usdt
    FROM yields y ASOF JOIN prices p ON p.asset_id = y.asset_id AND p.batch_id <= y.batch_id
),
earned AS (
    SELECT *, total_apr / 100 * (lead(batch_id) OVER w - batch_id) / 31536000 AS earned,
           first_value(price_usdt) OVER w AS start_price
    FROM priced
    WINDOW w AS (PARTITION BY asset_id ORDER BY batch_id)
),
grown AS (
    SELECT *, coalesce(sum(earned) OVER (
        PARTITION BY asset_id ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS accrued
    FROM earned
)
SELECT asset_id, batch_id, price_usdt, accrued, 100 * price_usdt / start_price * (1 + accrued) AS value_usd
FROM grown
