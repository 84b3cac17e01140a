-- Runs whose (repo, lib_path) is not a library of the snapshot.
WITH snap AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo, path ORDER BY scanned_at DESC, entry_id DESC) AS rn
                 FROM source_entries) WHERE rn = 1),
parts AS (SELECT repo, is_dir, string_split(path, '/') AS p FROM snap),
pos AS (SELECT repo, is_dir, p, unnest(range(2, len(p) + 1)) AS i FROM parts),
hits AS (SELECT DISTINCT repo, array_to_string(p[1:i - 1], '/') AS lib_path
         FROM pos WHERE p[i] = 'tests' AND (i < len(p) OR is_dir)),
libs AS (SELECT repo, lib_path FROM hits
         WHERE NOT list_has_any(string_split(lib_path, '/'), ['.venv', 'venv', 'env', '.env', 'site-packages'])),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id) AS k FROM test_logs) WHERE k = 1)
SELECT run_id, repo, lib_path, test_id, started_at,
       CASE WHEN repo IN (SELECT repo FROM snap) THEN 'not a library' ELSE 'no such repository' END AS reason
FROM r WHERE NOT EXISTS (SELECT 1 FROM libs l WHERE l.repo = r.repo AND l.lib_path = r.lib_path)
