WITH committed AS (
    SELECT * FROM asset_prices WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'hydration_price')
),
runs AS (SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS run FROM (SELECT DISTINCT batch_id FROM committed)),
priced AS (
    SELECT run, asset_id, price_usdt
    FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, asset_id ORDER BY row_seq DESC) AS place FROM committed)
    JOIN runs USING (batch_id)
    WHERE place = 1 AND price_usdt > 0
),
changes AS (
    SELECT now.run, now.asset_id, ln(now.price_usdt / before.price_usdt) AS change
    FROM priced now JOIN priced before ON before.asset_id = now.asset_id AND before.run = now.run - 1
)
SELECT a.asset_id AS asset_a, b.asset_id AS asset_b, count(*) AS samples,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM changes a JOIN changes b ON a.run = b.run AND a.asset_id < b.asset_id
GROUP BY ALL
HAVING count(*) >= 2
