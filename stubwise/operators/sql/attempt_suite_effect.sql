-- Each attempt with the suite runs of its directory just before and just after it.
WITH a AS (SELECT DISTINCT attempt_id, repo, workdir, target_file, started_at, ended_at, exit_code FROM attempt_logs),
r AS (SELECT DISTINCT run_id, repo, lib_path, started_at, return_code = 0 AS passed FROM test_logs
      WHERE test_id IS NULL AND return_code IS NOT NULL),
near AS (
  SELECT a.attempt_id,
         max({'at': r.started_at, 'id': r.run_id}) FILTER (r.started_at < a.started_at) AS b,
         min({'at': r.started_at, 'id': r.run_id}) FILTER (r.started_at >= a.ended_at) AS f
  FROM a JOIN r ON r.repo = a.repo AND r.lib_path = a.workdir GROUP BY a.attempt_id)
SELECT a.attempt_id, a.repo, a.workdir, a.target_file, a.exit_code,
       near.b.id AS before_run_id, near.f.id AS after_run_id,
       CASE WHEN rb.run_id IS NULL OR rf.run_id IS NULL THEN 'unknown'
            WHEN rb.passed AND rf.passed THEN 'still_passing'
            WHEN rb.passed THEN 'broke'
            WHEN rf.passed THEN 'fixed' ELSE 'still_failing' END AS effect,
       CASE WHEN rb.run_id IS NOT NULL AND rf.run_id IS NOT NULL THEN
         (SELECT count(*) FROM a AS o WHERE o.repo = a.repo AND o.workdir = a.workdir
          AND o.started_at >= near.b.at AND o.started_at <= near.f.at) END AS attempts_between
FROM a LEFT JOIN near USING (attempt_id)
LEFT JOIN r AS rb ON rb.run_id = near.b.id
LEFT JOIN r AS rf ON rf.run_id = near.f.id
