-- Error lines of each attempt's log, each counted for the first kind that fits.
WITH a AS (SELECT DISTINCT attempt_id, repo, workdir, target_file, attempt, exit_code, log FROM attempt_logs),
l AS (SELECT attempt_id, ltrim(unnest(regexp_split_to_array(log, '\r\n|\n|\r')), ' ' || chr(9)) AS line FROM a),
k AS (SELECT attempt_id,
             CASE WHEN regexp_matches(line, '(?i)could not parse') THEN 1
                  WHEN regexp_matches(line, '(?i)did not apply') THEN 2
                  WHEN regexp_matches(line, '(?i)response was empty') THEN 3
                  WHEN regexp_matches(line, '(?i)^traceback') THEN 4
                  WHEN regexp_matches(line, '(?i)^error:') THEN 5 END AS kind FROM l)
SELECT a.attempt_id, any_value(repo) AS repo, any_value(workdir) AS workdir,
       any_value(target_file) AS target_file, any_value(attempt) AS attempt, any_value(exit_code) AS exit_code,
       count(*) FILTER (kind = 1) AS parse_failures, count(*) FILTER (kind = 2) AS refused_edits,
       count(*) FILTER (kind = 3) AS empty_responses, count(*) FILTER (kind = 4) AS crashes,
       count(*) FILTER (kind = 5) AS other_errors
FROM a LEFT JOIN k USING (attempt_id) GROUP BY a.attempt_id
