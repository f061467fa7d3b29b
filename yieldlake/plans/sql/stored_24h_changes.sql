WITH committed AS (
    SELECT * FROM pool_metrics WHERE batch_id IN (SELECT batch_id FROM batch_ledger WHERE feed = 'moonbeam')
),
paired AS (
    SELECT m.*, e.batch_id AS earlier_batch_id, e.volume_usd_current AS volume_then, e.fees_usd_current AS fees_then, e.tx_count AS tx_then,
           row_number() OVER (PARTITION BY m.batch_id, m.row_seq ORDER BY e.batch_id DESC NULLS LAST, e.row_seq DESC) AS place
    FROM committed m
    LEFT JOIN committed e ON lower(e.pool_id) = lower(m.pool_id) AND m.batch_id - e.batch_id BETWEEN 82800 AND 90000
)
SELECT batch_id, row_seq, pool_id, earlier_batch_id, volume_usd_current - volume_then AS volume_24h,
       fees_usd_current - fees_then AS fees_24h, tx_count - tx_then AS tx_24h,
       volume_usd_current - volume_then - volume_usd_24h AS volume_difference
FROM paired
WHERE place = 1
