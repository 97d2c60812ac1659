-- First 100 keys of the hourly speed view in key order.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY view, year, month, day, hour, location
                                 ORDER BY written_at DESC, batch_id DESC, count DESC) AS rn
    FROM view_writes WHERE view = 'events_per_location_per_hour_speed'
),
speed AS (SELECT view, year, month, day, hour, location, count FROM ranked WHERE rn = 1)
SELECT year, month, day, hour, location, count FROM speed
ORDER BY year NULLS FIRST, month NULLS FIRST, day NULLS FIRST, hour NULLS FIRST, location NULLS FIRST
LIMIT 100
