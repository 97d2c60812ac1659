-- Rows whose stored calendar parts differ from the UTC parts of their timestamp.
WITH r AS (
    SELECT *, timezone('UTC', "timestamp") AS utc,
           try_strptime(printf('%04d-%02d-%02d %02d:%02d', year, month, day, hour, minutes), '%Y-%m-%d %H:%M') AS stored
    FROM raw_events WHERE "timestamp" IS NOT NULL
)
SELECT event_id, "timestamp", year, month, day, hour, minutes,
       CAST((epoch(stored) - epoch(date_trunc('minute', utc))) / 60 AS INTEGER) AS offset_minutes
FROM r
WHERE year IS DISTINCT FROM year(utc) OR month IS DISTINCT FROM month(utc) OR day IS DISTINCT FROM day(utc)
   OR hour IS DISTINCT FROM hour(utc) OR minutes IS DISTINCT FROM minute(utc)
