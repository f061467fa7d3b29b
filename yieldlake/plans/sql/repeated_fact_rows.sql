SELECT * FROM (
    SELECT 'site_metrics' AS table_name, batch_id, count(*) - count(DISTINCT s) AS extra_rows
    FROM (SELECT batch_id, site_metrics AS s FROM site_metrics) GROUP BY batch_id
    UNION ALL
    SELECT 'staking_assets', batch_id, count(*) - count(DISTINCT s)
    FROM (SELECT batch_id, staking_assets AS s FROM staking_assets) GROUP BY batch_id
    UNION ALL
    SELECT 'asset_yields', batch_id, count(*) - count(DISTINCT s)
    FROM (SELECT batch_id, asset_yields AS s FROM asset_yields) GROUP BY batch_id
    UNION ALL
    SELECT 'asset_prices', batch_id, count(*) - count(DISTINCT s)
    FROM (SELECT batch_id, asset_prices AS s FROM asset_prices) GROUP BY batch_id
    UNION ALL
    SELECT 'pool_metrics', batch_id, count(*) - count(DISTINCT s)
    FROM (SELECT batch_id, pool_metrics AS s FROM pool_metrics) GROUP BY batch_id
) WHERE extra_rows > 0
