-- Per library directory: targets solved first try, second try, not at all.
WITH o AS (
  SELECT repo, workdir, target_file, count(DISTINCT attempt_id) AS attempts,
         coalesce(bool_or(exit_code = 0), false) AS succeeded,
         min(attempt) FILTER (WHERE exit_code = 0) AS first_success
  FROM attempt_logs GROUP BY repo, workdir, target_file),
lf AS (SELECT repo, workdir, count(*) FILTER (WHERE exit_code IS NULL) AS launch_failures
       FROM attempt_logs GROUP BY repo, workdir)
SELECT o.repo, o.workdir, count(*) AS targets, count(*) FILTER (WHERE first_success = 1) AS first_try,
       count(*) FILTER (WHERE first_success = 2) AS second_try, count(*) FILTER (WHERE NOT succeeded) AS failed,
       max(lf.launch_failures) AS launch_failures, avg(attempts) AS mean_attempts
FROM o JOIN lf ON o.repo = lf.repo AND o.workdir = lf.workdir GROUP BY o.repo, o.workdir
