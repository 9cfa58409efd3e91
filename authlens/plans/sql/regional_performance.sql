SELECT region, fan_country,
       CAST(count(*) AS BIGINT) AS attempts,
       round(100.0 * count(*) FILTER (WHERE is_approved) / count(*), 2) AS auth_rate_pct,
       CAST(round(sum(amount_usd), 2) AS DOUBLE) AS attempted_value,
       CAST(round(sum(amount_usd) FILTER (WHERE NOT is_approved), 2) AS DOUBLE) AS declined_value,
       CAST(count(*) FILTER (WHERE gateway = 'vendor1') AS BIGINT) AS attempts_vendor1,
       round(100.0 * count(*) FILTER (WHERE gateway = 'vendor1' AND is_approved)
             / nullif(count(*) FILTER (WHERE gateway = 'vendor1'), 0), 2) AS auth_rate_vendor1,
       CAST(count(*) FILTER (WHERE gateway = 'vendor2') AS BIGINT) AS attempts_vendor2,
       round(100.0 * count(*) FILTER (WHERE gateway = 'vendor2' AND is_approved)
             / nullif(count(*) FILTER (WHERE gateway = 'vendor2'), 0), 2) AS auth_rate_vendor2,
       CAST(count(*) FILTER (WHERE geo_corridor = 'cross_border') AS BIGINT) AS cross_border_attempts
FROM base GROUP BY region, fan_country
