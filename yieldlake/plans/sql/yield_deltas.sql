WITH per_batch AS (
    SELECT asset_id, batch_id, total_apr FROM (
        SELECT *, row_number() OVER (PARTITION BY asset_id, batch_id ORDER BY row_seq DESC) AS rn
        FROM asset_yields
        WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'hydration')
    ) WHERE rn = 1
)
SELECT c.asset_id, c.batch_id, p.batch_id AS prev_batch_id, c.total_apr,
       c.total_apr - p.total_apr AS delta_total_apr
FROM per_batch c
JOIN per_batch p ON p.asset_id = c.asset_id
 AND p.batch_id = (SELECT max(x.batch_id) FROM per_batch x WHERE x.asset_id = c.asset_id AND x.batch_id < c.batch_id)
