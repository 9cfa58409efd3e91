WITH staged AS (
    SELECT CASE WHEN transaction_purpose = 'card_verification' THEN 2
                WHEN dq_exact_duplicate_row THEN 3
                WHEN dq_duplicate_charge_extra THEN 4
                WHEN dq_status_reason_conflict THEN 5
                ELSE 6 END AS stage
    FROM flagged
),
names AS (
    SELECT * FROM (VALUES (1, 'rows in the export'), (2, 'less card verification checks'),
                          (3, 'less exact duplicate rows'), (4, 'less duplicate approvals (extra copies)'),
                          (5, 'less status conflicts'), (6, 'eligible payments')) v(stage, stage_name)
)
SELECT CAST(n.stage AS INTEGER) AS stage, n.stage_name,
       CAST(CASE WHEN n.stage = 1 THEN (SELECT count(*) FROM staged)
                 WHEN n.stage = 6 THEN (SELECT count(*) FROM staged WHERE stage = 6)
                 ELSE -(SELECT count(*) FROM staged s WHERE s.stage = n.stage) END AS BIGINT) AS rows
FROM names n
