WITH slice AS (
    SELECT * FROM base
    WHERE payment_group = 'fan-initiated' AND billing_country = 'US'
      AND issuer_segment = 'mainstream' AND avs_outcome = 'full_match'
),
sides AS (
    SELECT '1 provider' AS comparison, gateway AS side, is_approved, amount_usd FROM slice
    UNION ALL
    SELECT '2 vendor2 merchant account', merchant_account, is_approved, amount_usd
    FROM slice WHERE gateway = 'vendor2' AND merchant_account IN ('fp_core_us', 'fp_latam')
)
SELECT comparison, side,
       CAST(count(*) AS BIGINT) AS payments,
       round(100.0 * count(*) FILTER (WHERE is_approved) / count(*), 1) AS auth_rate_pct,
       CAST(round(sum(amount_usd), 0) AS DOUBLE) AS attempted_value_usd,
       round(100.0 * CAST(sum(CASE WHEN is_approved THEN amount_usd ELSE 0 END) AS DOUBLE)
             / nullif(CAST(sum(amount_usd) AS DOUBLE), 0), 1) AS value_approval_pct
FROM sides GROUP BY comparison, side
