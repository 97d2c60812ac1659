-- Rows, quantity and distinct non-null locations per stored hour partition.
SELECT year, month, day, hour, count(*) AS rows, CAST(SUM(quantity) AS BIGINT) AS quantity,
       count(DISTINCT location) AS locations
FROM raw_events GROUP BY year, month, day, hour
