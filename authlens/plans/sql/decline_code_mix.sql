WITH views AS (
    SELECT 'raw (as supplied)' AS view_type, decline_reason_raw AS reason
    FROM base WHERE NOT is_approved AND decline_reason_raw IS NOT NULL
    UNION ALL
    SELECT 'normalised', coalesce(decline_reason_std, 'reason_not_captured') FROM base WHERE NOT is_approved
),
counted AS (
    SELECT view_type, reason, CAST(count(*) AS BIGINT) AS declines FROM views GROUP BY view_type, reason
),
ranked AS (
    SELECT view_type, reason, declines,
           round(100.0 * declines / sum(declines) OVER (PARTITION BY view_type), 2) AS pct_of_declines,
           CAST(row_number() OVER (PARTITION BY view_type ORDER BY declines DESC, reason ASC) AS INTEGER)
               AS rank_in_view
    FROM counted
)
SELECT * FROM ranked WHERE rank_in_view <= 10
