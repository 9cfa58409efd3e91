SELECT gateway, fan_email_token, card_bin, amount,
       CAST(count(*) FILTER (WHERE is_approved) AS BIGINT) AS approvals,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(round(coalesce(sum(amount_usd) FILTER (WHERE is_approved), 0), 2) AS DOUBLE) AS approved_usd
FROM flagged WHERE fan_email_token IS NOT NULL AND amount > 0
GROUP BY gateway, fan_email_token, card_bin, amount
HAVING count(*) FILTER (WHERE is_approved) > 1
