WITH l AS (SELECT DISTINCT feed, batch_id, data_hash FROM batch_ledger)
SELECT feed, batch_id,
       COALESCE(data_hash IS NOT NULL AND data_hash = lag(data_hash) OVER (PARTITION BY feed ORDER BY batch_id), false) AS redundant
FROM l
