WITH rows AS (SELECT DISTINCT * FROM payloads),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY feed, key, batch_id
        ORDER BY (status = 200) DESC, landed_at DESC, body DESC NULLS LAST, status DESC) AS rn
    FROM rows
),
copies AS (SELECT feed, key, batch_id, count(*) AS copies FROM payloads GROUP BY ALL)
SELECT r.feed, r.key, r.batch_id, r.status, r.fetched_at, r.landed_at, r.body, c.copies
FROM ranked r JOIN copies c
  ON r.feed = c.feed AND r.key IS NOT DISTINCT FROM c.key AND r.batch_id = c.batch_id
WHERE r.rn = 1
