SELECT s.source_rows, f.fact_rows
FROM (SELECT CAST(count(*) AS BIGINT) AS source_rows FROM gateway_attempts) s,
     (SELECT CAST(count(*) AS BIGINT) AS fact_rows FROM flagged) f
WHERE s.source_rows <> f.fact_rows
