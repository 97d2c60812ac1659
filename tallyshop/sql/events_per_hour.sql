-- Quantity per year, month, day, hour over the whole archive.
SELECT year, month, day, hour, CAST(SUM(quantity) AS BIGINT) AS count
FROM raw_events
GROUP BY year, month, day, hour
