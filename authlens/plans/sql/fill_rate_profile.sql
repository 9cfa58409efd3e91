WITH cells AS (
    SELECT 'vendor' AS column_name, vendor, nullif(trim(vendor, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'merchant_account' AS column_name, vendor, nullif(trim(merchant_account, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'psp_reference' AS column_name, vendor, nullif(trim(psp_reference, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'scheme_reference' AS column_name, vendor, nullif(trim(scheme_reference, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'payment_account_reference' AS column_name, vendor, nullif(trim(payment_account_reference, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'payment_method' AS column_name, vendor, nullif(trim(payment_method, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'payment_method_variant' AS column_name, vendor, nullif(trim(payment_method_variant, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'creation_date_ts' AS column_name, vendor, nullif(trim(creation_date_ts, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'creation_date_time_zone' AS column_name, vendor, nullif(trim(creation_date_time_zone, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'currency' AS column_name, vendor, nullif(trim(currency, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'amount' AS column_name, vendor, nullif(trim(amount, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'risk_scoring' AS column_name, vendor, nullif(trim(risk_scoring, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'transaction_type' AS column_name, vendor, nullif(trim(transaction_type, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'shopper_name' AS column_name, vendor, nullif(trim(shopper_name, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'card_bin' AS column_name, vendor, nullif(trim(card_bin, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'card_last_4' AS column_name, vendor, nullif(trim(card_last_4, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'shopper_ip' AS column_name, vendor, nullif(trim(shopper_ip, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'shopper_country' AS column_name, vendor, nullif(trim(shopper_country, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'issuer_name' AS column_name, vendor, nullif(trim(issuer_name, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'issuer_bin' AS column_name, vendor, nullif(trim(issuer_bin, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'issuer_city' AS column_name, vendor, nullif(trim(issuer_city, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'issuer_country' AS column_name, vendor, nullif(trim(issuer_country, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'acquirer_response' AS column_name, vendor, nullif(trim(acquirer_response, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'authorisation_code' AS column_name, vendor, nullif(trim(authorisation_code, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'raw_acquirer_response' AS column_name, vendor, nullif(trim(raw_acquirer_response, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'message_authentication_code' AS column_name, vendor, nullif(trim(message_authentication_code, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'shopper_email' AS column_name, vendor, nullif(trim(shopper_email, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'shopper_reference' AS column_name, vendor, nullif(trim(shopper_reference, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'three_d_directory_response' AS column_name, vendor, nullif(trim(three_d_directory_response, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'three_d_authentication_response' AS column_name, vendor, nullif(trim(three_d_authentication_response, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'cvc2_response' AS column_name, vendor, nullif(trim(cvc2_response, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'avs_response' AS column_name, vendor, nullif(trim(avs_response, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'billing_street' AS column_name, vendor, nullif(trim(billing_street, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'billing_house_number_name' AS column_name, vendor, nullif(trim(billing_house_number_name, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'billing_city' AS column_name, vendor, nullif(trim(billing_city, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'billing_postal_code_zip' AS column_name, vendor, nullif(trim(billing_postal_code_zip, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'billing_state_province' AS column_name, vendor, nullif(trim(billing_state_province, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
    UNION ALL
    SELECT 'billing_country' AS column_name, vendor, nullif(trim(billing_country, ' '), '') IS NOT NULL AS filled FROM gateway_attempts
),
per AS (
    SELECT column_name, vendor AS gateway, count(*) AS rows, count(*) FILTER (WHERE filled) AS filled
    FROM cells WHERE vendor IN ('vendor1', 'vendor2') GROUP BY 1, 2
    UNION ALL
    SELECT column_name, 'all', count(*), count(*) FILTER (WHERE filled) FROM cells GROUP BY 1
)
SELECT column_name, gateway, CAST(rows AS BIGINT) AS rows, CAST(filled AS BIGINT) AS filled,
       round(100.0 * filled / rows, 1) AS fill_pct
FROM per
