-- Per target file: attempts, success, first success, last exit code, time span.
SELECT repo, workdir, target_file, count(DISTINCT attempt_id) AS attempts,
       coalesce(bool_or(exit_code = 0), false) AS succeeded,
       min(attempt) FILTER (WHERE exit_code = 0) AS first_success,
       arg_max_null(exit_code, (started_at, attempt_id)) AS last_exit_code,
       min(started_at) AS first_started_at, max(ended_at) AS last_ended_at
FROM attempt_logs GROUP BY repo, workdir, target_file
