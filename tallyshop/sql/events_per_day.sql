-- Quantity per year, month, day over the whole archive.
SELECT year, month, day, CAST(SUM(quantity) AS BIGINT) AS count
FROM raw_events
GROUP BY year, month, day
