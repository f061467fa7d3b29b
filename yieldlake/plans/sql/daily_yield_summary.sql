WITH rows AS (
    SELECT 'hydration' AS chain, asset_id AS item, total_apr AS apy, created_at FROM (
        SELECT DISTINCT * FROM asset_yields
        WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'hydration'))
    UNION ALL
    SELECT 'moonbeam', pool_id, final_apr, created_at FROM (
        SELECT DISTINCT * FROM pool_metrics
        WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'moonbeam'))
    UNION ALL
    SELECT 'bifrost', lower(Asset), CAST(COALESCE(apy, apyBase + apyReward) AS DOUBLE), created_at FROM (
        SELECT DISTINCT * FROM site_metrics
        WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'bifrost'))
    WHERE Asset IS NOT NULL
      AND lower(Asset) NOT IN ('tvl', 'addresses', 'revenue', 'bncprice')
      AND (apy IS NOT NULL OR apyBase IS NOT NULL OR apyReward IS NOT NULL)
)
SELECT chain, item, CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS samples,
       min(apy) AS min_apy, avg(apy) AS avg_apy, max(apy) AS max_apy
FROM rows WHERE apy IS NOT NULL
GROUP BY 1, 2, 3
