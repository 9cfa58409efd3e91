WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', d) AS DATE) AS metric_month
    FROM (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS d)
),
per AS (
    SELECT CAST(date_trunc('month', reporting_date) AS DATE) AS metric_month,
           count(*) AS attempts, sum(CASE WHEN is_approved THEN 1 ELSE 0 END) AS approvals
    FROM base GROUP BY 1
)
SELECT m.metric_month,
       CAST(coalesce(p.attempts, 0) AS BIGINT) AS payment_attempts,
       CAST(coalesce(p.approvals, 0) AS BIGINT) AS approved_payments,
       CAST(p.approvals AS DOUBLE) / nullif(p.attempts, 0) AS authorisation_rate
FROM months m LEFT JOIN per p USING (metric_month)
