WITH active AS (
    SELECT DISTINCT batch_id, position_id, lower(pool_id) AS pool_id, tick_lower, tick_upper,
           CAST(liquidity AS DOUBLE) AS L, CAST(pool_sqrt_price AS DOUBLE) / pow(2, 96) AS cur
    FROM pool_positions
    WHERE regexp_matches(liquidity, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
      AND CAST(liquidity AS DOUBLE) > 0
),
bounds AS (
    SELECT *, least(sqrt(pow(1.0001, tick_lower)), sqrt(pow(1.0001, tick_upper))) AS lo,
              greatest(sqrt(pow(1.0001, tick_lower)), sqrt(pow(1.0001, tick_upper))) AS hi
    FROM active
),
clamped AS (SELECT *, least(greatest(cur, lo), hi) AS p FROM bounds)
SELECT batch_id, position_id, pool_id,
       CASE WHEN cur < hi THEN L * (hi - p) / (p * hi) ELSE 0 END AS amount0,
       CASE WHEN cur > lo THEN L * (p - lo) ELSE 0 END AS amount1
FROM clamped
