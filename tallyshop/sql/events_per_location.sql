-- Quantity per location over the whole archive.
SELECT location, CAST(SUM(quantity) AS BIGINT) AS count
FROM raw_events
GROUP BY location
