-- Speed-view rows whose count fell below the key's previous row.
WITH rows AS (SELECT DISTINCT * FROM view_writes WHERE view LIKE '%\_speed' ESCAPE '\'),
ordered AS (
    SELECT *, lag(count) OVER (PARTITION BY view, year, month, day, hour, location
                               ORDER BY written_at, batch_id, count) AS previous_count
    FROM rows
)
SELECT view, year, month, day, hour, location, written_at, run_id, batch_id, previous_count, count
FROM ordered WHERE count < previous_count
