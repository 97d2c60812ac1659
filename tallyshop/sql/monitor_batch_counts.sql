-- Distinct records per 10-second arrival window.
WITH records AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY arrival_ts) AS rn
        FROM event_messages)
    WHERE rn = 1
)
SELECT to_timestamp((epoch_ms(arrival_ts) // 10000) * 10) AS window_start, count(*) AS records FROM records GROUP BY ALL
