-- Hourly view rows for stored hours in [2017-12-31 00, 2018-01-02 00).
SELECT year, month, day, hour, location, CAST(SUM(quantity) AS BIGINT) AS count
FROM raw_events
WHERE year * 1000000 + month * 10000 + day * 100 + hour >= 2017123100
  AND year * 1000000 + month * 10000 + day * 100 + hour < 2018010200
GROUP BY year, month, day, hour, location
