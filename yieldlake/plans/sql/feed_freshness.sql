WITH moment AS (SELECT max(landed_at) AS as_of FROM payloads),
feeds AS (
    SELECT * FROM (VALUES ('site'), ('staking'), ('farm_apr'), ('tvl'), ('volume'), ('quotes'),
                          ('pool_apr'), ('farming_apr'), ('pools')) AS t(feed)
),
good AS (
    SELECT feed, max(fetched_at) AS last_fetched_at FROM payloads, moment
    WHERE status = 200 AND landed_at <= moment.as_of GROUP BY feed
)
SELECT f.feed, g.last_fetched_at,
       CAST(epoch(m.as_of) - epoch(g.last_fetched_at) AS BIGINT) AS age_seconds,
       COALESCE(epoch(m.as_of) - epoch(g.last_fetched_at) < 7200, false) AS fresh
FROM feeds f CROSS JOIN moment m LEFT JOIN good g ON g.feed = f.feed
