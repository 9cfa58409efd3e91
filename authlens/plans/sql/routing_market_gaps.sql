WITH per AS (
    SELECT fan_country,
           count(*) FILTER (WHERE gateway = 'vendor1') AS n1,
           count(*) FILTER (WHERE gateway = 'vendor1' AND is_approved) AS a1,
           count(*) FILTER (WHERE gateway = 'vendor2') AS n2,
           count(*) FILTER (WHERE gateway = 'vendor2' AND is_approved) AS a2
    FROM base GROUP BY fan_country
)
SELECT fan_country,
       CAST(n1 AS BIGINT) AS vendor1_attempts,
       round(100.0 * a1 / n1, 2) AS vendor1_auth_rate_pct,
       CAST(n2 AS BIGINT) AS vendor2_attempts,
       round(100.0 * a2 / n2, 2) AS vendor2_auth_rate_pct,
       round(100.0 * (a1 / n1 - a2 / n2), 2) AS gap_pp
FROM per WHERE n1 >= 30 AND n2 >= 30
