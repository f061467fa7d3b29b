WITH u AS (__UNIFIED_YIELDS__),
rows AS (
    SELECT lower(json_extract_string(symbol, '$.symbol')) AS symbol_key, chain, apy
    FROM u
    WHERE chain IN ('bifrost', 'hydration') AND apy IS NOT NULL
      AND json_extract_string(symbol, '$.symbol') IS NOT NULL
),
best AS (
    SELECT symbol_key, chain AS best_chain FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol_key ORDER BY apy DESC, chain ASC) AS rn FROM rows
    ) WHERE rn = 1
)
SELECT r.symbol_key, count(DISTINCT chain) AS chains, count(*) AS rows, min(apy) AS min_apy,
       max(apy) AS max_apy, max(apy) - min(apy) AS spread, any_value(b.best_chain) AS best_chain
FROM rows r JOIN best b USING (symbol_key)
GROUP BY r.symbol_key
