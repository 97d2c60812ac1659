-- The nine grains in one result; gid has bit 1 where a column is rolled up.
SELECT CAST(GROUPING(year, month, day, hour, location) AS INTEGER) AS gid,
       year, month, day, hour, location, CAST(SUM(quantity) AS BIGINT) AS count
FROM raw_events
GROUP BY GROUPING SETS (
    (year, month, day, hour, location), (year, month, day, location), (year, month, location),
    (year, location), (location), (year), (year, month), (year, month, day), (year, month, day, hour)
)
