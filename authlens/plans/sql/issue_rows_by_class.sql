WITH totals AS (SELECT count(*) AS n FROM flagged),
per AS (
    UNPIVOT (
        SELECT count(*) FILTER (WHERE dq_missing_timestamp) AS dq_missing_timestamp,
               count(*) FILTER (WHERE dq_psp_reference_collision) AS dq_psp_reference_collision,
               count(*) FILTER (WHERE dq_exact_duplicate_row) AS dq_exact_duplicate_row,
               count(*) FILTER (WHERE dq_suspected_duplicate_charge) AS dq_suspected_duplicate_charge,
               count(*) FILTER (WHERE dq_duplicate_charge_extra) AS dq_duplicate_charge_extra,
               count(*) FILTER (WHERE dq_status_reason_conflict) AS dq_status_reason_conflict,
               count(*) FILTER (WHERE dq_auth_code_contamination) AS dq_auth_code_contamination,
               count(*) FILTER (WHERE dq_sentinel_auth_code) AS dq_sentinel_auth_code,
               count(*) FILTER (WHERE dq_approved_without_auth_code) AS dq_approved_without_auth_code,
               count(*) FILTER (WHERE dq_missing_card_scheme) AS dq_missing_card_scheme,
               count(*) FILTER (WHERE dq_missing_initiator) AS dq_missing_initiator,
               count(*) FILTER (WHERE dq_missing_avs) AS dq_missing_avs,
               count(*) FILTER (WHERE dq_decline_without_reason) AS dq_decline_without_reason,
               count(*) FILTER (WHERE dq_non_reporting_currency) AS dq_non_reporting_currency,
               count(*) FILTER (WHERE dq_missing_fan_reference) AS dq_missing_fan_reference,
               count(*) FILTER (WHERE dq_missing_issuer_country) AS dq_missing_issuer_country,
               count(*) FILTER (WHERE dq_unlabelled_card_verification) AS dq_unlabelled_card_verification,
               count(*) FILTER (WHERE dq_issuer_name_variant) AS dq_issuer_name_variant,
               count(*) FILTER (WHERE dq_placeholder_fan_reference) AS dq_placeholder_fan_reference,
               count(*) FILTER (WHERE dq_scheme_ref_precision_lost) AS dq_scheme_ref_precision_lost,
               count(*) FILTER (WHERE dq_shared_server_ip) AS dq_shared_server_ip,
               count(*) FILTER (WHERE dq_invalid_card_bin) AS dq_invalid_card_bin
        FROM flagged
    ) ON COLUMNS(*) INTO NAME issue VALUE rows_affected
)
SELECT issue, CAST(rows_affected AS BIGINT) AS rows_affected,
       round(100.0 * rows_affected / (SELECT n FROM totals), 2) AS pct_of_rows
FROM per WHERE rows_affected > 0
