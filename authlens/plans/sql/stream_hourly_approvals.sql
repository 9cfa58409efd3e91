SELECT vendor AS gateway,
       make_timestamp(epoch_us(attempted_at) // 3600000000 * 3600000000) AS hour_start,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (acquirer_response = 'Approved') AS BIGINT) AS approvals,
       CAST(count(*) FILTER (trim(acquirer_response, ' ') = 'Failed') AS BIGINT) AS failures,
       CAST(count(*) FILTER (acquirer_response = 'Approved') AS DOUBLE) / count(*) AS approval_rate
FROM attempt_deliveries
WHERE vendor IN ('vendor1', 'vendor2') AND epoch_us(arrived_at) - epoch_us(attempted_at) <= 72 * 3600000000
GROUP BY 1, 2
