WITH per AS (
    SELECT fan_country,
           count(*) FILTER (WHERE gateway = 'vendor2') AS n2,
           CAST(count(*) FILTER (WHERE gateway = 'vendor1' AND is_approved) AS DOUBLE)
               / nullif(count(*) FILTER (WHERE gateway = 'vendor1'), 0) AS r1,
           CAST(count(*) FILTER (WHERE gateway = 'vendor2' AND is_approved) AS DOUBLE)
               / nullif(count(*) FILTER (WHERE gateway = 'vendor2'), 0) AS r2
    FROM base GROUP BY fan_country
),
gap_priced AS (
    SELECT n2, r2, greatest(coalesce(r1, r2), r2) AS best FROM per WHERE n2 > 0
)
SELECT CAST(coalesce(sum(n2), 0) AS BIGINT) AS vendor2_attempts,
       round(100.0 * sum(n2 * r2) / sum(n2), 2) AS vendor2_auth_rate_pct,
       round(100.0 * sum(n2 * best) / sum(n2), 2) AS adjusted_auth_rate_pct,
       round(100.0 * sum(n2 * (best - r2)) / sum(n2), 2) AS gap_pp,
       CAST(round(sum(n2 * (best - r2)), 0) AS DOUBLE) AS incremental_approvals
FROM gap_priced
