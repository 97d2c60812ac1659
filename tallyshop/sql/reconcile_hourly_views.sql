-- Hourly keys where batch recompute, counter view and speed view disagree.
WITH w AS (SELECT DISTINCT * FROM view_writes WHERE view = 'events_per_location_per_hour'),
latest AS (SELECT view, run_id, batch_id, max(written_at) AS written_at FROM w GROUP BY view, run_id, batch_id),
counter AS (
    SELECT w.view, w.year, w.month, w.day, w.hour, w.location, CAST(SUM(w.count) AS BIGINT) AS count
    FROM w JOIN latest ON w.view = latest.view AND w.run_id = latest.run_id AND w.batch_id = latest.batch_id
                      AND w.written_at = latest.written_at
    GROUP BY w.view, w.year, w.month, w.day, w.hour, w.location
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY view, year, month, day, hour, location
                                 ORDER BY written_at DESC, batch_id DESC, count DESC) AS rn
    FROM view_writes WHERE view = 'events_per_location_per_hour_speed'
),
speed AS (SELECT view, year, month, day, hour, location, count FROM ranked WHERE rn = 1),
batch AS (SELECT year, month, day, hour, location, CAST(SUM(quantity) AS BIGINT) AS count FROM raw_events
          GROUP BY year, month, day, hour, location),
keys AS (SELECT year, month, day, hour, location FROM batch UNION SELECT year, month, day, hour, location FROM counter
         UNION SELECT year, month, day, hour, location FROM speed)
SELECT k.year, k.month, k.day, k.hour, k.location, b.count AS batch_count, c.count AS counter_count, s.count AS speed_count
FROM keys k
LEFT JOIN batch b ON k.year IS NOT DISTINCT FROM b.year AND k.month IS NOT DISTINCT FROM b.month AND k.day IS NOT DISTINCT FROM b.day
    AND k.hour IS NOT DISTINCT FROM b.hour AND k.location IS NOT DISTINCT FROM b.location
LEFT JOIN counter c ON k.year IS NOT DISTINCT FROM c.year AND k.month IS NOT DISTINCT FROM c.month AND k.day IS NOT DISTINCT FROM c.day
    AND k.hour IS NOT DISTINCT FROM c.hour AND k.location IS NOT DISTINCT FROM c.location
LEFT JOIN speed s ON k.year IS NOT DISTINCT FROM s.year AND k.month IS NOT DISTINCT FROM s.month AND k.day IS NOT DISTINCT FROM s.day
    AND k.hour IS NOT DISTINCT FROM s.hour AND k.location IS NOT DISTINCT FROM s.location
WHERE b.count IS DISTINCT FROM c.count OR c.count IS DISTINCT FROM s.count
