SELECT transaction_key, gateway, gateway_status, authorisation_code, decline_reason_raw, decline_reason_std
FROM flagged WHERE dq_status_reason_conflict
