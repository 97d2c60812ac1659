-- Rows whose value satisfies the strict message schema, typed.
SELECT topic, kafka_partition, kafka_offset,
       CAST(json_extract(value, '$.messageId') AS BIGINT) AS messageId, CAST(json_extract(value, '$.timestamp') AS BIGINT) AS timestamp,
       json_extract_string(value, '$.visitOrigin') AS visitOrigin,
       json_extract_string(value, '$.deviceType') AS deviceType,
       json_extract_string(value, '$.os') AS os,
       json_extract_string(value, '$.location') AS location,
       json_extract_string(value, '$.department') AS department,
       CAST(json_extract(value, '$.productId') AS BIGINT) AS productId, CAST(json_extract(value, '$.quantity') AS INTEGER) AS quantity,
       json_extract_string(value, '$.action') AS action, CAST(json_extract(value, '$.transactionId') AS BIGINT) AS transactionId,
       json_extract_string(value, '$.paymentType') AS paymentType, json_extract_string(value, '$.shipmentType') AS shipmentType
FROM event_messages
WHERE CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN (
          (json_type(value, '$.messageId') = 'BIGINT' AND TRY_CAST(json_extract(value, '$.messageId') AS BIGINT) BETWEEN -9223372036854775808 AND 9223372036854775807 OR json_type(value, '$.messageId') = 'UBIGINT' AND TRY_CAST(json_extract(value, '$.messageId') AS UBIGINT) <= 9223372036854775807)
          AND (json_type(value, '$.timestamp') = 'BIGINT' AND TRY_CAST(json_extract(value, '$.timestamp') AS BIGINT) BETWEEN -9223372036854775808 AND 9223372036854775807 OR json_type(value, '$.timestamp') = 'UBIGINT' AND TRY_CAST(json_extract(value, '$.timestamp') AS UBIGINT) <= 9223372036854775807)
          AND (json_type(value, '$.productId') = 'BIGINT' AND TRY_CAST(json_extract(value, '$.productId') AS BIGINT) BETWEEN -9223372036854775808 AND 9223372036854775807 OR json_type(value, '$.productId') = 'UBIGINT' AND TRY_CAST(json_extract(value, '$.productId') AS UBIGINT) <= 9223372036854775807)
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
