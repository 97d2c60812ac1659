-- What every stored view reads as: counter rule or speed rule by name.
WITH w AS (SELECT DISTINCT * FROM view_writes WHERE view NOT LIKE '%\_speed' ESCAPE '\'),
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
    FROM view_writes WHERE view LIKE '%\_speed' ESCAPE '\'
),
speed AS (SELECT view, year, month, day, hour, location, count FROM ranked WHERE rn = 1)
SELECT * FROM counter UNION ALL SELECT * FROM speed
