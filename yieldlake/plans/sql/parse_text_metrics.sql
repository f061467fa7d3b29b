WITH rows AS (SELECT DISTINCT batch_id, row_seq, mev_7day_apy, gasFeeApy FROM site_metrics),
cleaned AS (
    SELECT batch_id, row_seq,
           trim(mev_7day_apy) AS m, replace(replace(trim(mev_7day_apy), ',', ''), '%', '') AS mc,
           trim(gasFeeApy) AS g, replace(replace(trim(gasFeeApy), ',', ''), '%', '') AS gc
    FROM rows
)
SELECT batch_id, row_seq,
       CASE WHEN m IS NULL OR m = '' OR lower(m) = 'nan'
                 OR NOT regexp_matches(mc, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN NULL
            ELSE TRY_CAST(mc AS DECIMAL(38,18)) END AS mev_7day_apy,
       CASE WHEN g IS NULL OR g = '' OR lower(g) = 'nan'
                 OR NOT regexp_matches(gc, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN NULL
            ELSE TRY_CAST(gc AS DECIMAL(38,18)) END AS gas_fee_apy
FROM cleaned
