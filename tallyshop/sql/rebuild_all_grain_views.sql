-- The nine grain views, named, from one grouping-sets aggregation.
SELECT CASE CAST(GROUPING(year, month, day, hour, location) AS INTEGER)
         WHEN 0 THEN 'events_per_location_per_hour' WHEN 2 THEN 'events_per_location_per_day'
         WHEN 6 THEN 'events_per_location_per_month' WHEN 14 THEN 'events_per_location_per_year'
         WHEN 30 THEN 'events_per_location' WHEN 15 THEN 'events_per_year'
         WHEN 7 THEN 'events_per_month' WHEN 3 THEN 'events_per_day' WHEN 1 THEN 'events_per_hour' END AS view,
       year, month, day, hour, location, CAST(SUM(quantity) AS BIGINT) AS count
FROM raw_events
GROUP BY GROUPING SETS (
    (year, month, day, hour, location), (year, month, day, location), (year, month, location),
    (year, location), (location), (year), (year, month), (year, month, day), (year, month, day, hour)
)
