WITH quoted AS (
    SELECT batch_id, lower(token_id) AS token, price_usd
    FROM token_prices
    QUALIFY row_number() OVER (PARTITION BY batch_id, lower(token_id) ORDER BY row_seq DESC) = 1
),
valued AS (
    SELECT m.*, m.amount_token0 * p0.price_usd + m.amount_token1 * p1.price_usd AS reserves_usd
    FROM pool_metrics m
    LEFT JOIN quoted p0 ON p0.batch_id = m.batch_id AND p0.token = lower(m.token0_id)
    LEFT JOIN quoted p1 ON p1.batch_id = m.batch_id AND p1.token = lower(m.token1_id)
),
rated AS (
    SELECT *, CASE WHEN fees_usd_24h IS NULL OR reserves_usd IS NULL THEN NULL
                   WHEN reserves_usd <= 0 THEN 0
                   ELSE fees_usd_24h * 365 / reserves_usd * 100 END AS fee_apr
    FROM valued
)
SELECT batch_id, row_seq, pool_id, reserves_usd, fee_apr, pools_apr, fee_apr - pools_apr AS apr_difference
FROM rated
