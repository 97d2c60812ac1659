-- The ten products of each department and month with the largest purchased quantity.
WITH sold AS (
    SELECT year, month, department, product_id, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS purchased
    FROM raw_events WHERE action = 'purchase' AND product_id IS NOT NULL
    GROUP BY year, month, department, product_id
)
SELECT year, month, department,
       CAST(row_number() OVER (PARTITION BY year, month, department ORDER BY purchased DESC, product_id) AS INTEGER) AS rank,
       product_id, purchased
FROM sold
QUALIFY rank <= 10
