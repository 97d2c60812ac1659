-- Stored location values that are not a known state code, and the code they map to once trimmed and upper-cased.
WITH codes AS (
    SELECT DISTINCT trim(split_part(line, ',', 3), ' ' || chr(9) || chr(13) || chr(10)) AS code FROM location_lines
),
per_value AS (
    SELECT location, count(*) AS rows, CAST(SUM(quantity) AS BIGINT) AS quantity FROM raw_events GROUP BY location
)
SELECT p.location, p.rows, p.quantity, c.code AS maps_to
FROM per_value p LEFT JOIN codes c ON upper(trim(p.location)) = c.code
WHERE p.location IS NULL OR p.location NOT IN (SELECT code FROM codes)
