-- Compaction keeps every archive row unchanged.
SELECT * FROM raw_events
