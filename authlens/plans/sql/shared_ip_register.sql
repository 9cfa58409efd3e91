SELECT fan_ip,
       CAST(count(DISTINCT fan_country) AS BIGINT) AS countries,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE is_approved) AS BIGINT) AS approvals,
       round(100.0 * count(*) FILTER (WHERE is_approved) / count(*), 2) AS auth_rate_pct,
       CAST(count(*) FILTER (WHERE gateway = 'vendor1') AS BIGINT) AS vendor1_rows
FROM flagged WHERE fan_ip IS NOT NULL
GROUP BY fan_ip HAVING count(DISTINCT fan_country) > 5
