-- The archive with UTC calendar parts, real nulls, known location codes, and redelivered events once.
WITH codes AS (SELECT DISTINCT regexp_replace(split_part(line, ',', 3), '^\s+|\s+$', '', 'g') AS code FROM location_lines),
mended AS (
    SELECT COALESCE(CAST(year("timestamp" AT TIME ZONE 'UTC') AS INTEGER), year) AS year,
           COALESCE(CAST(month("timestamp" AT TIME ZONE 'UTC') AS INTEGER), month) AS month,
           COALESCE(CAST(day("timestamp" AT TIME ZONE 'UTC') AS INTEGER), day) AS day,
           COALESCE(CAST(hour("timestamp" AT TIME ZONE 'UTC') AS INTEGER), hour) AS hour,
           COALESCE(CAST(minute("timestamp" AT TIME ZONE 'UTC') AS INTEGER), minutes) AS minutes,
           event_id,
           "message_id",
           "timestamp",
           NULLIF(visit_origin, 'null') AS visit_origin,
           NULLIF(device_type, 'null') AS device_type,
           NULLIF(os, 'null') AS os,
           NULLIF(location, 'null') AS location,
           NULLIF(department, 'null') AS department,
           "product_id",
           "quantity",
           NULLIF(action, 'null') AS action,
           "transaction_id",
           NULLIF(payment_type, 'null') AS payment_type,
           NULLIF(shipment_type, 'null') AS shipment_type
    FROM raw_events
)
SELECT "year", "month", "day", "hour", "minutes", MIN(event_id) AS event_id, "message_id", "timestamp", "visit_origin", "device_type", "os", COALESCE(code, location) AS location, "department", "product_id", "quantity", "action", "transaction_id", "payment_type", "shipment_type"
FROM mended LEFT JOIN codes ON upper(code) = upper(regexp_replace(location, '^\s+|\s+$', '', 'g')) AND code <> ''
GROUP BY "year", "month", "day", "hour", "minutes", "message_id", "timestamp", "visit_origin", "device_type", "os", COALESCE(code, location), "department", "product_id", "quantity", "action", "transaction_id", "payment_type", "shipment_type"
