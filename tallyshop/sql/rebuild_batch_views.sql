-- Day, month and year per-location views, keys a view lacks left null.
SELECT 'events_per_location_per_day' AS view, year, month, day, location, CAST(SUM(quantity) AS BIGINT) AS count
FROM raw_events GROUP BY year, month, day, location
UNION ALL
SELECT 'events_per_location_per_month', year, month, NULL, location, CAST(SUM(quantity) AS BIGINT)
FROM raw_events GROUP BY year, month, location
UNION ALL
SELECT 'events_per_location_per_year', year, NULL, NULL, location, CAST(SUM(quantity) AS BIGINT)
FROM raw_events GROUP BY year, location
