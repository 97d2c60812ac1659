-- Wall-clock parts of each event's timestamp in America/Los_Angeles.
SELECT event_id,
       CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, CAST(day(t) AS INTEGER) AS day,
       CAST(hour(t) AS INTEGER) AS hour, CAST(minute(t) AS INTEGER) AS minutes
FROM (SELECT event_id, timezone('America/Los_Angeles', "timestamp") AS t FROM raw_events)
