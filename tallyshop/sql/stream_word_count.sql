-- Token occurrences per 5-second arrival window.
WITH records AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY arrival_ts) AS rn
        FROM event_messages)
    WHERE rn = 1
),
tokens AS (
    SELECT topic, kafka_partition, kafka_offset, arrival_ts,
           CASE WHEN value IS NULL THEN []
                WHEN value = '' THEN ['']
                WHEN rtrim(value, ' ') = '' THEN []
                ELSE string_split(rtrim(value, ' '), ' ') END AS words
    FROM records
)
SELECT to_timestamp((epoch_ms(arrival_ts) // 5000) * 5) AS window_start, word, count(*) AS count
FROM (SELECT arrival_ts, unnest(words) AS word FROM tokens)
GROUP BY ALL
