-- Quantity per year, month over the whole archive.
SELECT year, month, CAST(SUM(quantity) AS BIGINT) AS count
FROM raw_events
GROUP BY year, month
