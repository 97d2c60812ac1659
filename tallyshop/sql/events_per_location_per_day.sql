-- Quantity per year, month, day, location over the whole archive.
SELECT year, month, day, location, CAST(SUM(quantity) AS BIGINT) AS count
FROM raw_events
GROUP BY year, month, day, location
