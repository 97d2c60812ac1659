-- The nine counter views after every write, replays replacing their batch.
WITH w AS (SELECT DISTINCT * FROM view_writes WHERE view IN ('events_per_location_per_hour', 'events_per_location_per_day', 'events_per_location_per_month', 'events_per_location_per_year', 'events_per_location', 'events_per_year', 'events_per_month', 'events_per_day', 'events_per_hour')),
latest AS (SELECT view, run_id, batch_id, max(written_at) AS written_at FROM w GROUP BY view, run_id, batch_id),
counter AS (
    SELECT w.view, w.year, w.month, w.day, w.hour, w.location, CAST(SUM(w.count) AS BIGINT) AS count
    FROM w JOIN latest ON w.view = latest.view AND w.run_id = latest.run_id AND w.batch_id = latest.batch_id
                      AND w.written_at = latest.written_at
    GROUP BY w.view, w.year, w.month, w.day, w.hour, w.location
)
SELECT * FROM counter
