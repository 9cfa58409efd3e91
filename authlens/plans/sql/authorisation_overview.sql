WITH cuts AS (
    SELECT 'total' AS breakdown, 'all' AS segment, is_approved, amount_usd FROM base
    UNION ALL SELECT 'gateway', gateway, is_approved, amount_usd FROM base
    UNION ALL SELECT 'region', region, is_approved, amount_usd FROM base
    UNION ALL SELECT 'corridor', geo_corridor, is_approved, amount_usd FROM base
    UNION ALL SELECT 'card_scheme', card_scheme, is_approved, amount_usd FROM base
)
SELECT breakdown, segment,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE is_approved) AS BIGINT) AS approvals,
       round(100.0 * count(*) FILTER (WHERE is_approved) / count(*), 2) AS auth_rate_pct,
       CAST(round(sum(amount_usd), 2) AS DOUBLE) AS attempted_value,
       CAST(round(sum(amount_usd) FILTER (WHERE NOT is_approved), 2) AS DOUBLE) AS declined_value
FROM cuts GROUP BY breakdown, segment
