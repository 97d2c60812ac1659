-- Quantity per year over the whole archive.
SELECT year, CAST(SUM(quantity) AS BIGINT) AS count
FROM raw_events
GROUP BY year
