SELECT CAST(count(*) AS BIGINT) AS all_rows,
       CAST(count(*) FILTER (WHERE is_approved) AS BIGINT) AS all_row_approvals,
       CAST(count(*) FILTER (WHERE is_analysis_eligible) AS BIGINT) AS eligible_rows,
       CAST(count(*) FILTER (WHERE is_analysis_eligible) AS DOUBLE) / nullif(count(*), 0) AS analysis_eligible_share,
       CAST(count(*) FILTER (WHERE is_approved AND transaction_purpose = 'card_verification' AND is_analysis_eligible)
            AS DOUBLE)
           / nullif(count(*) FILTER (WHERE transaction_purpose = 'card_verification' AND is_analysis_eligible), 0)
           AS card_verification_pass_rate
FROM flagged
