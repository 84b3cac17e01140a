-- Tests that the latest suite run of a library lists as failed, and since when.
WITH r AS (SELECT DISTINCT ON (run_id) * FROM test_logs WHERE test_id IS NULL AND return_code IS NOT NULL),
o AS (SELECT run_id, repo, lib_path, started_at, return_code, list_filter(string_split(
             regexp_replace(coalesce(stdout, '') || coalesce(stderr, ''), '\x{1B}\[[0-9;]*m', '', 'g'), chr(10)),
             lambda x: starts_with(x, 'FAILED ')) AS lines FROM r),
n AS (SELECT *, row_number() OVER (PARTITION BY repo, lib_path ORDER BY started_at DESC, run_id DESC) AS back
      FROM o WHERE return_code = 0 OR len(lines) > 0),
l AS (SELECT *, unnest(lines)[8:] AS rest, generate_subscripts(lines, 1) AS line FROM n WHERE return_code <> 0),
t AS (SELECT *, string_split(rest, ' - ')[1] AS named FROM l),
c AS (SELECT run_id, repo, lib_path, started_at, back, line,
             regexp_replace(named, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') AS test,
             regexp_replace(rest[len(named) + 4:], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') AS message FROM t),
f AS (SELECT run_id, repo, lib_path, started_at, back, test, arg_min(message, line) AS message
      FROM c GROUP BY run_id, repo, lib_path, started_at, back, test),
s AS (SELECT *, row_number() OVER (PARTITION BY repo, lib_path, test ORDER BY back) AS k FROM f)
SELECT repo, lib_path, test, min(run_id) FILTER (back = 1) AS run_id, min(message) FILTER (back = 1) AS message,
       min(started_at) AS failing_since, count(*) AS runs
FROM s WHERE back = k GROUP BY repo, lib_path, test
