-- Quantity per year, month, location over the whole archive.
SELECT year, month, location, CAST(SUM(quantity) AS BIGINT) AS count
FROM raw_events
GROUP BY year, month, location
