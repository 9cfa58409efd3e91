SELECT * FROM (
    SELECT CAST(count(*) AS BIGINT) AS attempts,
           CAST((SELECT count(*) FROM base) AS BIGINT) AS payments,
           CAST(count(*) FILTER (WHERE NOT is_payment) AS BIGINT) AS card_checks,
           CAST(count(*) FILTER (WHERE is_payment AND NOT is_analysis_eligible) AS BIGINT) AS excluded
    FROM flagged
) WHERE attempts <> payments + card_checks + excluded
