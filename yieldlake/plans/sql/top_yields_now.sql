SELECT chain, rk AS rank, symbol, apy, tvl, price FROM (
    SELECT *, row_number() OVER (
        PARTITION BY chain ORDER BY apy DESC, symbol ASC NULLS LAST, batch_id DESC) AS rk
    FROM (__UNIFIED_YIELDS__) u
    WHERE apy IS NOT NULL
) WHERE rk <= 10
