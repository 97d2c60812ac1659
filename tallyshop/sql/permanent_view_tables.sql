-- Rows and totals of the archive and of each stored view, read by its rule.
WITH counters AS (
    SELECT view, year, month, day, hour, location, SUM(count) AS count FROM (
        SELECT DISTINCT * FROM view_writes WHERE NOT ends_with(view, '_speed')
        QUALIFY written_at = max(written_at) OVER (PARTITION BY view, run_id, batch_id)
    ) GROUP BY view, year, month, day, hour, location
),
speeds AS (
    SELECT view, count FROM view_writes WHERE ends_with(view, '_speed')
    QUALIFY row_number() OVER (PARTITION BY view, year, month, day, hour, location ORDER BY written_at DESC, batch_id DESC, count DESC) = 1
),
grains AS (SELECT unnest(['events_per_location_per_hour', 'events_per_location_per_day', 'events_per_location_per_month',
    'events_per_location_per_year', 'events_per_location', 'events_per_year', 'events_per_month', 'events_per_day', 'events_per_hour']) AS view),
names AS (SELECT view FROM grains UNION ALL SELECT view || '_speed' FROM grains),
keys AS (SELECT view, count FROM counters UNION ALL SELECT view, count FROM speeds)
SELECT view AS table_name, COUNT(keys.view) AS row_count, CAST(SUM(count) AS BIGINT) AS total
FROM names LEFT JOIN keys USING (view) GROUP BY view
UNION ALL
SELECT 'raw_events', COUNT(*), CAST(SUM(quantity) AS BIGINT) FROM raw_events
