-- Archive rows of stored hours in [2017-12-31 20, 2018-01-01 04).
SELECT * FROM raw_events
WHERE year * 1000000 + month * 10000 + day * 100 + hour >= 2017123120
  AND year * 1000000 + month * 10000 + day * 100 + hour < 2018010104
