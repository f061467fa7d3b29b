WITH active AS (
    SELECT DISTINCT batch_id, position_id, lower(pool_id) AS pool_id, tick_lower, tick_upper,
           CAST(liquidity AS DOUBLE) AS L, CAST(pool_sqrt_price AS DOUBLE) / pow(2, 96) AS cur,
           token0_decimals, token1_decimals
    FROM pool_positions
    WHERE regexp_matches(liquidity, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
      AND CAST(liquidity AS DOUBLE) > 0
),
reference AS (
    SELECT batch_id, pool_id, cur AS ref_cur, token0_decimals AS d0, token1_decimals AS d1 FROM (
        SELECT *, row_number() OVER (
            PARTITION BY batch_id, pool_id ORDER BY TRY_CAST(position_id AS HUGEINT) NULLS LAST, position_id) AS rn
        FROM active
    ) WHERE rn = 1
),
bounds AS (
    SELECT a.batch_id, a.pool_id, a.L, r.ref_cur AS cur, r.d0, r.d1,
           least(sqrt(pow(1.0001, tick_lower)), sqrt(pow(1.0001, tick_upper))) AS lo,
           greatest(sqrt(pow(1.0001, tick_lower)), sqrt(pow(1.0001, tick_upper))) AS hi
    FROM active a JOIN reference r USING (batch_id, pool_id)
),
moves AS (SELECT unnest([-10, -5, -2, -1, 1, 2, 5, 10]) AS move),
crossed AS (
    SELECT batch_id, pool_id, move, L, d0, d1,
           greatest(lo, least(cur, cur * sqrt(1 + move / 100.0))) AS a, least(hi, greatest(cur, cur * sqrt(1 + move / 100.0))) AS b
    FROM bounds CROSS JOIN moves
)
SELECT batch_id, pool_id, move,
       sum(CASE WHEN a >= b THEN 0 WHEN move > 0 THEN L * (1 / a - 1 / b) ELSE L * (b - a) END)
       / pow(10, any_value(CASE WHEN move > 0 THEN d0 ELSE d1 END)) AS amount
FROM crossed
GROUP BY batch_id, pool_id, move
