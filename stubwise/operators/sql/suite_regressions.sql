-- Failed suite runs whose preceding run of the same directory passed.
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id) AS k FROM test_logs) WHERE k = 1),
o AS (SELECT *, regexp_replace(coalesce(stdout, '') || coalesce(stderr, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') AS out FROM r),
h AS (SELECT *, list_filter(string_split(out, chr(10)),
                            lambda x: regexp_matches(x, '\p{Nd}+ (failed|passed|xfailed|warnings)')) AS hits FROM o),
s AS (SELECT *, CASE WHEN len(hits) > 0 THEN regexp_replace(hits[-1], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') ELSE '' END AS summary,
             coalesce(return_code = 0, false) AS passed FROM h),
p AS (SELECT *, lag(passed) OVER w AS prev_passed, lag(run_id) OVER w AS previous_run_id,
             lag(started_at) OVER w AS previous_started_at
      FROM s WHERE test_id IS NULL
      WINDOW w AS (PARTITION BY repo, lib_path ORDER BY started_at, run_id))
SELECT run_id, repo, lib_path, started_at, summary, previous_run_id, previous_started_at
FROM p WHERE NOT passed AND prev_passed
