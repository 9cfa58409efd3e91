SELECT 'quality_table' AS child, transaction_key FROM flagged WHERE false
