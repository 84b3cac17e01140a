-- Directories D (not the root) with D/tests a directory, outside excluded directories.
WITH snap AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo, path ORDER BY scanned_at DESC, entry_id DESC) AS rn
                 FROM source_entries) WHERE rn = 1),
parts AS (SELECT repo, is_dir, string_split(path, '/') AS p FROM snap),
pos AS (SELECT repo, is_dir, p, unnest(range(2, len(p) + 1)) AS i FROM parts),
hits AS (SELECT DISTINCT repo, array_to_string(p[1:i - 1], '/') AS lib_path
         FROM pos WHERE p[i] = 'tests' AND (i < len(p) OR is_dir))
SELECT repo, lib_path, string_split(lib_path, '/')[-1] AS library
FROM hits
WHERE NOT list_has_any(string_split(lib_path, '/'), ['.venv', 'venv', 'env', '.env', 'site-packages'])
