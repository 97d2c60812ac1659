-- Quantity per year, location over the whole archive.
SELECT year, location, CAST(SUM(quantity) AS BIGINT) AS count
FROM raw_events
GROUP BY year, location
