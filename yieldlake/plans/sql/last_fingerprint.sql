SELECT feed, batch_id, data_hash FROM (
    SELECT DISTINCT feed, batch_id, data_hash FROM batch_ledger
) l
WHERE batch_id = (SELECT max(batch_id) FROM batch_ledger x WHERE x.feed = l.feed)
