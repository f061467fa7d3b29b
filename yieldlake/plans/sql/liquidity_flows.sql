WITH active AS (
    SELECT DISTINCT batch_id, position_id, lower(pool_id) AS pool_id, token0_decimals, token1_decimals,
           CAST(liquidity AS DOUBLE) AS L, CAST(pool_sqrt_price AS DOUBLE) / pow(2, 96) AS cur,
           least(sqrt(pow(1.0001, tick_lower)), sqrt(pow(1.0001, tick_upper))) AS lo,
           greatest(sqrt(pow(1.0001, tick_lower)), sqrt(pow(1.0001, tick_upper))) AS hi
    FROM pool_positions
    WHERE regexp_matches(liquidity, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
      AND CAST(liquidity AS DOUBLE) > 0
),
runs AS (
    SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS before
    FROM (SELECT DISTINCT batch_id FROM pool_positions)
),
now_rows AS (SELECT a.* FROM active a JOIN runs USING (batch_id) WHERE before IS NOT NULL),
then_rows AS (SELECT r.batch_id AS run, a.* EXCLUDE (batch_id) FROM active a JOIN runs r ON r.before = a.batch_id),
pairs AS (
    SELECT coalesce(n.batch_id, t.run) AS batch_id, coalesce(n.pool_id, t.pool_id) AS pool_id,
           n.L IS NULL AS closed, t.L IS NULL AS opened, coalesce(n.L, 0) - coalesce(t.L, 0) AS change,
           coalesce(n.lo, t.lo) AS lo, coalesce(n.hi, t.hi) AS hi,
           CASE WHEN n.L IS NULL THEN t.cur ELSE n.cur END AS cur,
           coalesce(n.token0_decimals, t.token0_decimals) AS dec0, coalesce(n.token1_decimals, t.token1_decimals) AS dec1
    FROM now_rows n FULL JOIN then_rows t
      ON n.batch_id = t.run AND n.pool_id = t.pool_id AND n.position_id = t.position_id
),
tokens AS (
    SELECT *, abs(change) * (hi - p) / (p * hi) / pow(10, dec0) AS t0, abs(change) * (p - lo) / pow(10, dec1) AS t1
    FROM (SELECT *, least(greatest(cur, lo), hi) AS p FROM pairs)
)
SELECT batch_id, pool_id, count(*) FILTER (opened) AS opened, count(*) FILTER (closed) AS closed,
       coalesce(sum(t0) FILTER (change > 0), 0) AS added0, coalesce(sum(t1) FILTER (change > 0), 0) AS added1,
       coalesce(sum(t0) FILTER (change < 0), 0) AS removed0, coalesce(sum(t1) FILTER (change < 0), 0) AS removed1
FROM tokens
GROUP BY batch_id, pool_id
