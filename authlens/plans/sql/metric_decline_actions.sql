SELECT coalesce(business_action, CASE WHEN NOT is_approved THEN 'reason_not_captured' END) AS business_action,
       CAST(sum(CASE WHEN is_approved THEN 0 ELSE 1 END) AS BIGINT) AS declined_payments,
       CAST(sum(CASE WHEN is_approved THEN 0 ELSE amount_usd END) AS DOUBLE) AS declined_value_usd
FROM base GROUP BY 1
