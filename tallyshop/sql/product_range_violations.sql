-- Rows whose department is unknown or whose product id is outside its department's range.
SELECT r.event_id, r.department, r.product_id, d.base_product_id
FROM raw_events r LEFT JOIN departments d ON r.department = d.department
WHERE d.base_product_id IS NULL OR r.product_id IS NULL
   OR r.product_id < d.base_product_id OR r.product_id > d.base_product_id + 4997
