-- Last batch, last write, batches and distinct writes per view and stream run.
SELECT view, run_id, max(batch_id) AS last_batch_id, max(written_at) AS last_written_at,
       count(DISTINCT batch_id) AS batches, count(DISTINCT (batch_id, written_at)) AS writes
FROM view_writes GROUP BY view, run_id
