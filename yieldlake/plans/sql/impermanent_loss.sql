WITH active AS (
    SELECT DISTINCT batch_id, position_id, lower(pool_id) AS pool_id, token0_decimals, token1_decimals,
           CAST(liquidity AS DOUBLE) AS L, CAST(pool_sqrt_price AS DOUBLE) / pow(2, 96) AS cur,
           least(sqrt(pow(1.0001, tick_lower)), sqrt(pow(1.0001, tick_upper))) AS lo,
           greatest(sqrt(pow(1.0001, tick_lower)), sqrt(pow(1.0001, tick_upper))) AS hi
    FROM pool_positions
    WHERE regexp_matches(liquidity, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
      AND CAST(liquidity AS DOUBLE) > 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY pool_id, position_id ORDER BY batch_id) AS first_rank,
              row_number() OVER (PARTITION BY pool_id, position_id ORDER BY batch_id DESC) AS last_rank
    FROM active
),
spans AS (
    SELECT e.*, x.cur AS exit_cur, least(greatest(e.cur, e.lo), e.hi) AS p, least(greatest(x.cur, e.lo), e.hi) AS q
    FROM ranked e JOIN ranked x ON e.pool_id = x.pool_id AND e.position_id = x.position_id
    WHERE e.first_rank = 1 AND x.last_rank = 1 AND e.batch_id < x.batch_id
),
valued AS (
    SELECT pool_id,
           (L * (hi - p) / (p * hi) * exit_cur * exit_cur + L * (p - lo)) / pow(10, token1_decimals) AS held,
           (L * (hi - q) / (q * hi) * exit_cur * exit_cur + L * (q - lo)) / pow(10, token1_decimals) AS pooled
    FROM spans
)
SELECT pool_id, count(*) AS positions, sum(held) AS hold_value, sum(pooled) AS pool_value,
       CASE WHEN sum(held) <> 0 THEN sum(pooled) / sum(held) END AS value_ratio
FROM valued
GROUP BY pool_id
