SELECT gateway, currency,
       CAST(count(*) AS BIGINT) AS payment_attempts,
       CAST(count(*) FILTER (gateway_status = 'Failed') AS DOUBLE) / count(*) AS failure_rate,
       CAST(count(DISTINCT card_bin) FILTER (is_approved AND fan_country = 'US') AS BIGINT) AS us_approved_bins,
       count(*) / CAST(nullif(count(DISTINCT fan_email_token) FILTER (is_approved), 0) AS DOUBLE) AS attempts_per_paying_fan
FROM base
GROUP BY 1, 2
