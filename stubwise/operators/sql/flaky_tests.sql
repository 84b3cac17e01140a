-- Single tests with both passing and failing runs.
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id) AS k FROM test_logs) WHERE k = 1),
o AS (SELECT *, regexp_replace(coalesce(stdout, '') || coalesce(stderr, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') AS out FROM r),
h AS (SELECT *, list_filter(string_split(out, chr(10)),
                            lambda x: regexp_matches(x, '\p{Nd}+ (failed|passed|xfailed|warnings)')) AS hits FROM o),
s AS (SELECT *, CASE WHEN len(hits) > 0 THEN regexp_replace(hits[-1], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') ELSE '' END AS summary,
             coalesce(return_code = 0, false) AS passed FROM h)
SELECT repo, lib_path, test_id, count(*) AS runs, count(*) FILTER (WHERE passed) AS passes,
       count(*) FILTER (WHERE NOT passed) AS failures,
       min(started_at) FILTER (WHERE NOT passed) AS first_failure_at,
       max(started_at) FILTER (WHERE passed) AS last_pass_at
FROM s WHERE test_id IS NOT NULL GROUP BY repo, lib_path, test_id
HAVING count(*) FILTER (WHERE passed) > 0 AND count(*) FILTER (WHERE NOT passed) > 0
