-- Total quantity per stored archive year.
SELECT year, CAST(SUM(quantity) AS BIGINT) AS quantity FROM raw_events GROUP BY year
