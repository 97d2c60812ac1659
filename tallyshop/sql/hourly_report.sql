-- Hourly totals ordered by location (nulls first), then time; first 1,000 rows.
SELECT location, year, month, day, hour, CAST(SUM(quantity) AS BIGINT) AS count
FROM raw_events
GROUP BY location, year, month, day, hour
ORDER BY location NULLS FIRST, year, month, day, hour
LIMIT 1000
