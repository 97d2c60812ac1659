-- Groups of rows equal in every column but event_id, with two or more rows.
SELECT min(event_id) AS first_event_id, count(*) AS copies,
       message_id, transaction_id, "timestamp", location, quantity
FROM raw_events
GROUP BY year, month, day, hour, minutes, message_id, "timestamp", visit_origin, device_type, os, location,
         department, product_id, quantity, action, transaction_id, payment_type, shipment_type
HAVING count(*) >= 2
