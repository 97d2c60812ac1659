-- The nine speed views as of 2018-01-01 00:00 UTC.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY view, year, month, day, hour, location
                                 ORDER BY written_at DESC, batch_id DESC, count DESC) AS rn
    FROM view_writes WHERE view IN ('events_per_location_per_hour_speed', 'events_per_location_per_day_speed', 'events_per_location_per_month_speed', 'events_per_location_per_year_speed', 'events_per_location_speed', 'events_per_year_speed', 'events_per_month_speed', 'events_per_day_speed', 'events_per_hour_speed') AND written_at <= TIMESTAMPTZ '2018-01-01 00:00:00+00'
),
speed AS (SELECT view, year, month, day, hour, location, count FROM ranked WHERE rn = 1)
SELECT * FROM speed
