-- Each file charged to the outermost library containing it.
WITH snap AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo, path ORDER BY scanned_at DESC, entry_id DESC) AS rn
                 FROM source_entries) WHERE rn = 1),
parts AS (SELECT repo, is_dir, string_split(path, '/') AS p FROM snap),
pos AS (SELECT repo, is_dir, p, unnest(range(2, len(p) + 1)) AS i FROM parts),
hits AS (SELECT DISTINCT repo, array_to_string(p[1:i - 1], '/') AS lib_path
         FROM pos WHERE p[i] = 'tests' AND (i < len(p) OR is_dir)),
libs AS (SELECT repo, lib_path, string_split(lib_path, '/')[-1] AS library FROM hits
         WHERE NOT list_has_any(string_split(lib_path, '/'), ['.venv', 'venv', 'env', '.env', 'site-packages'])),
lf AS (SELECT f.repo, l.lib_path, l.library, f.path, substr(f.path, length(l.lib_path) + 2) AS rel_path
       FROM snap f JOIN libs l ON f.repo = l.repo AND starts_with(f.path, l.lib_path || '/')
       WHERE NOT f.is_dir)
SELECT repo, path, lib_path, library, rel_path FROM (
  SELECT *, row_number() OVER (PARTITION BY repo, path ORDER BY length(lib_path)) AS r FROM lf)
WHERE r = 1
