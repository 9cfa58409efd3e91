WITH steps AS (
    SELECT 1 AS step, 'raw export' AS step_name, gateway, is_approved, amount AS value FROM flagged
    UNION ALL
    SELECT 2, 'separate verification checks', gateway, is_approved, amount FROM flagged
    WHERE transaction_purpose = 'payment'
    UNION ALL
    SELECT 3, 'remove ineligible rows', gateway, is_approved, amount FROM flagged
    WHERE transaction_purpose = 'payment' AND is_analysis_eligible
    UNION ALL
    SELECT 4, 'convert currency', gateway, is_approved, amount_usd FROM flagged
    WHERE transaction_purpose = 'payment' AND is_analysis_eligible
)
SELECT CAST(step AS INTEGER) AS step, step_name,
       CAST(count(*) AS BIGINT) AS rows_counted,
       round(100.0 * count(*) FILTER (WHERE is_approved) / count(*), 2) AS auth_rate_pct,
       round(100.0 * count(*) FILTER (WHERE is_approved AND gateway = 'vendor2')
             / nullif(count(*) FILTER (WHERE gateway = 'vendor2'), 0), 2) AS vendor2_auth_rate_pct,
       CAST(round(sum(value), 2) AS DOUBLE) AS attempted_value,
       CAST(round(sum(value) FILTER (WHERE NOT is_approved), 2) AS DOUBLE) AS declined_value
FROM steps GROUP BY step, step_name
