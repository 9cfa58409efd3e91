SELECT coalesce(decline_category, 'data_quality_anomaly') AS decline_category,
       coalesce(decline_reason_std, 'reason_not_captured') AS decline_reason_std,
       coalesce(is_retryable_decline, false) AS is_retryable_decline,
       coalesce(recovery_lever, 'Pipeline fix - capture decline reason') AS recovery_lever,
       CAST(count(*) AS BIGINT) AS declines,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct_of_all_declines,
       CAST(round(sum(amount_usd), 2) AS DOUBLE) AS declined_value,
       CAST(count(*) FILTER (WHERE gateway = 'vendor1') AS BIGINT) AS declines_vendor1,
       CAST(count(*) FILTER (WHERE gateway = 'vendor2') AS BIGINT) AS declines_vendor2,
       CAST(count(DISTINCT fan_email_token) AS BIGINT) AS distinct_fans
FROM base WHERE NOT is_approved
GROUP BY 1, 2, 3, 4
