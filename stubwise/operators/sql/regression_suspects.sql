-- Edits made to a library between a failed suite run and the passing run before it.
WITH r AS (SELECT DISTINCT run_id, repo, lib_path, test_id, started_at, return_code FROM test_logs),
p AS (SELECT *, lag(return_code) OVER w AS previous_code, lag(started_at) OVER w AS previous_started_at
      FROM r WHERE test_id IS NULL
      WINDOW w AS (PARTITION BY repo, lib_path ORDER BY started_at, run_id)),
e AS (SELECT DISTINCT edit_id, repo, path, op, source, attempt_id, edited_at FROM file_edits)
SELECT run_id, edit_id, repo, lib_path, path, op, source, attempt_id, edited_at,
       count(*) OVER (PARTITION BY run_id) AS suspects
FROM p JOIN e USING (repo)
WHERE previous_code = 0 AND return_code IS DISTINCT FROM 0 AND starts_with(path, lib_path || '/')
  AND edited_at >= previous_started_at AND edited_at < started_at
