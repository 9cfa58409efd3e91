SELECT gateway, CAST(count(*) AS BIGINT) AS rows_without_timestamp,
       min(creation_clock_raw) AS min_clock_fragment, max(creation_clock_raw) AS max_clock_fragment
FROM flagged WHERE NOT has_resolvable_timestamp GROUP BY gateway
