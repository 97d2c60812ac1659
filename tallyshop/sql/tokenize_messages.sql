-- Space-separated tokens of each distinct record, trailing empty tokens dropped.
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
SELECT topic, kafka_partition, kafka_offset, CAST(i - 1 AS INTEGER) AS position, words[i] AS word
FROM (SELECT *, generate_subscripts(words, 1) AS i FROM tokens)
