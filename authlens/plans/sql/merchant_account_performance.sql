WITH rows_ AS (
    SELECT * FROM base
    WHERE payment_group IN ('fan-initiated', 'subscription rebill', 'other merchant-initiated')
),
countries AS (
    SELECT gateway, merchant_account, billing_country, count(*) AS n
    FROM rows_ WHERE billing_country IS NOT NULL GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY gateway, merchant_account ORDER BY n DESC, billing_country) AS rk
    FROM countries
),
top3 AS (
    SELECT gateway, merchant_account, string_agg(billing_country, ', ' ORDER BY rk) AS top_billing_countries
    FROM ranked WHERE rk <= 3 GROUP BY 1, 2
)
SELECT r.gateway, r.merchant_account, t.top_billing_countries, r.payment_group,
       CAST(count(*) AS BIGINT) AS attempts,
       round(100.0 * count(*) FILTER (WHERE is_approved) / count(*), 1) AS auth_rate_pct,
       CAST(round(sum(amount_usd) FILTER (WHERE NOT is_approved), 0) AS DOUBLE) AS declined_value_usd
FROM rows_ r
LEFT JOIN top3 t ON t.gateway = r.gateway AND t.merchant_account IS NOT DISTINCT FROM r.merchant_account
GROUP BY r.gateway, r.merchant_account, t.top_billing_countries, r.payment_group
