-- Final counter views of the rollup stream: true sums at nine grains.
WITH records AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY arrival_ts) AS rn
        FROM event_messages)
    WHERE rn = 1
),
facts AS (
    SELECT topic, kafka_partition, kafka_offset, arrival_ts,
           CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, CAST(day(t) AS INTEGER) AS day,
           CAST(hour(t) AS INTEGER) AS hour, location, quantity
    FROM (
        SELECT topic, kafka_partition, kafka_offset, arrival_ts,
               epoch_ms(CAST(json_extract(value, '$.timestamp') AS BIGINT)) AS t,
               json_extract_string(value, '$.location') AS location,
               CAST(json_extract(value, '$.quantity') AS BIGINT) AS quantity
        FROM records
        WHERE CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN (
          (json_type(value, '$.messageId') = 'BIGINT' AND TRY_CAST(json_extract(value, '$.messageId') AS BIGINT) BETWEEN -9223372036854775808 AND 9223372036854775807 OR json_type(value, '$.messageId') = 'UBIGINT' AND TRY_CAST(json_extract(value, '$.messageId') AS UBIGINT) <= 9223372036854775807)
          AND (json_type(value, '$.timestamp') = 'BIGINT' AND TRY_CAST(json_extract(value, '$.timestamp') AS BIGINT) BETWEEN -9223372036854775808 AND 9223372036854775807 OR json_type(value, '$.timestamp') = 'UBIGINT' AND TRY_CAST(json_extract(value, '$.timestamp') AS UBIGINT) <= 9223372036854775807)
          AND (json_type(value, '$.productId') = 'BIGINT' AND TRY_CAST(json_extract(value, '$.productId') AS BIGINT) BETWEEN -2147483648 AND 2147483647 OR json_type(value, '$.productId') = 'UBIGINT' AND TRY_CAST(json_extract(value, '$.productId') AS UBIGINT) <= 2147483647)
          AND (json_type(value, '$.transactionId') = 'BIGINT' AND TRY_CAST(json_extract(value, '$.transactionId') AS BIGINT) BETWEEN -9223372036854775808 AND 9223372036854775807 OR json_type(value, '$.transactionId') = 'UBIGINT' AND TRY_CAST(json_extract(value, '$.transactionId') AS UBIGINT) <= 9223372036854775807)
          AND (json_type(value, '$.quantity') = 'BIGINT' AND TRY_CAST(json_extract(value, '$.quantity') AS BIGINT) BETWEEN -2147483648 AND 2147483647 OR json_type(value, '$.quantity') = 'UBIGINT' AND TRY_CAST(json_extract(value, '$.quantity') AS UBIGINT) <= 2147483647)
          AND json_type(value, '$.visitOrigin') = 'VARCHAR'
          AND json_type(value, '$.deviceType') = 'VARCHAR'
          AND json_type(value, '$.os') = 'VARCHAR'
          AND json_type(value, '$.location') = 'VARCHAR'
          AND json_type(value, '$.department') = 'VARCHAR'
          AND json_type(value, '$.action') = 'VARCHAR'
          AND json_type(value, '$.paymentType') = 'VARCHAR'
          AND json_type(value, '$.shipmentType') = 'VARCHAR') ELSE false END
    )
)
SELECT CASE CAST(GROUPING(year, month, day, hour, location) AS INTEGER) WHEN 0 THEN 'events_per_location_per_hour' WHEN 2 THEN 'events_per_location_per_day' WHEN 6 THEN 'events_per_location_per_month' WHEN 14 THEN 'events_per_location_per_year' WHEN 30 THEN 'events_per_location' WHEN 15 THEN 'events_per_year' WHEN 7 THEN 'events_per_month' WHEN 3 THEN 'events_per_day' WHEN 1 THEN 'events_per_hour' END AS view,
       year, month, day, hour, location, CAST(SUM(quantity) AS BIGINT) AS count
FROM facts
GROUP BY GROUPING SETS (
    (year, month, day, hour, location), (year, month, day, location), (year, month, location),
    (year, location), (location), (year), (year, month), (year, month, day), (year, month, day, hour)
)
