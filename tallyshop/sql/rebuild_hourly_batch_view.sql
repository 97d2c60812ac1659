-- The hourly batch view: quantity per stored hour and location.
SELECT year, month, day, hour, location, CAST(SUM(quantity) AS BIGINT) AS count
FROM raw_events
GROUP BY year, month, day, hour, location
