WITH r AS (__POOL_RESERVES__),
d AS (SELECT *, CAST(make_timestamp(batch_id * 1000000) AS DATE) AS day FROM r)
SELECT pool_id, day, arg_max(batch_id, batch_id) AS batch_id, count(*) AS batches,
       arg_max(positions, batch_id) AS positions,
       arg_max(amount_token0, batch_id) AS amount_token0,
       arg_max(amount_token1, batch_id) AS amount_token1
FROM d GROUP BY pool_id, day
