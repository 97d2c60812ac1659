-- Quantity per America/Los_Angeles wall-clock hour and location.
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, CAST(day(t) AS INTEGER) AS day,
       CAST(hour(t) AS INTEGER) AS hour, location, CAST(SUM(quantity) AS BIGINT) AS count
FROM (SELECT timezone('America/Los_Angeles', "timestamp") AS t, location, quantity FROM raw_events)
GROUP BY ALL
