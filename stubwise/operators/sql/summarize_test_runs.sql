-- Per run: last stripped output line that looks like a test summary, and the verdict.
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id) AS k FROM test_logs) WHERE k = 1),
o AS (SELECT run_id, repo, lib_path, test_id, return_code,
             regexp_replace(coalesce(stdout, '') || coalesce(stderr, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') AS out
      FROM r),
h AS (SELECT *, list_filter(string_split(out, chr(10)),
                            lambda x: regexp_matches(x, '\p{Nd}+ (failed|passed|xfailed|warnings)')) AS hits FROM o)
SELECT run_id, repo, lib_path, test_id,
       CASE WHEN len(hits) > 0 THEN regexp_replace(hits[-1], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') ELSE '' END AS summary,
       coalesce(return_code = 0, false) AS passed
FROM h
