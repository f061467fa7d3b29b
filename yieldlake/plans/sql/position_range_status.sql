WITH active AS (
    SELECT DISTINCT batch_id, position_id, lower(pool_id) AS pool_id, tick_lower, tick_upper,
           CAST(pool_sqrt_price AS DOUBLE) / pow(2, 96) AS cur
    FROM pool_positions
    WHERE regexp_matches(liquidity, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
      AND CAST(liquidity AS DOUBLE) > 0
),
bounds AS (
    SELECT *, least(sqrt(pow(1.0001, tick_lower)), sqrt(pow(1.0001, tick_upper))) AS lo,
              greatest(sqrt(pow(1.0001, tick_lower)), sqrt(pow(1.0001, tick_upper))) AS hi
    FROM active
)
SELECT batch_id, pool_id,
       count(*) FILTER (WHERE cur <= lo) AS below,
       count(*) FILTER (WHERE cur > lo AND cur < hi) AS in_range,
       count(*) FILTER (WHERE cur > lo AND cur >= hi) AS above
FROM bounds
GROUP BY batch_id, pool_id
