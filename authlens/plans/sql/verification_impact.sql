SELECT coalesce(avs_outcome, 'no_avs_returned') AS avs_outcome,
       CAST(count(*) AS BIGINT) AS attempts,
       round(100.0 * count(*) / sum(count(*)) OVER (), 1) AS pct_of_volume,
       round(100.0 * count(*) FILTER (WHERE is_approved) / count(*), 2) AS auth_rate_pct,
       CAST(round(sum(amount_usd) FILTER (WHERE NOT is_approved), 2) AS DOUBLE) AS declined_value,
       round(100.0 * count(*) FILTER (WHERE geo_corridor = 'cross_border') / count(*), 1) AS pct_cross_border,
       round(100.0 * count(*) FILTER (WHERE gateway = 'vendor2') / count(*), 1) AS pct_vendor2,
       CAST(round(avg(amount_usd), 2) AS DOUBLE) AS avg_attempt_value
FROM base GROUP BY 1
