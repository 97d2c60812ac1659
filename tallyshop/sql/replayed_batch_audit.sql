-- Batches written more than once, and whether any two writes differ in their rows.
WITH rows AS (
    SELECT DISTINCT view, run_id, batch_id, written_at, year, month, day, hour, location, count FROM view_writes
),
per_batch AS (
    SELECT view, run_id, batch_id, count(DISTINCT written_at) AS writes,
           min(written_at) AS first_written_at, max(written_at) AS last_written_at
    FROM view_writes GROUP BY view, run_id, batch_id HAVING count(DISTINCT written_at) >= 2
),
presence AS (
    SELECT view, run_id, batch_id, count(*) AS held_by FROM rows
    GROUP BY view, run_id, batch_id, year, month, day, hour, location, count
)
SELECT p.view, p.run_id, p.batch_id, p.writes, p.first_written_at, p.last_written_at,
       bool_or(q.held_by < p.writes) AS changed
FROM per_batch p JOIN presence q ON p.view = q.view AND p.run_id = q.run_id AND p.batch_id = q.batch_id
GROUP BY p.view, p.run_id, p.batch_id, p.writes, p.first_written_at, p.last_written_at
