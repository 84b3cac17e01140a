-- Per repository: files, directory rows, bytes, Python files, unreadable files, libraries.
WITH snap AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo, path ORDER BY scanned_at DESC, entry_id DESC) AS rn
                 FROM source_entries) WHERE rn = 1),
parts AS (SELECT repo, is_dir, string_split(path, '/') AS p FROM snap),
pos AS (SELECT repo, is_dir, p, unnest(range(2, len(p) + 1)) AS i FROM parts),
hits AS (SELECT DISTINCT repo, array_to_string(p[1:i - 1], '/') AS lib_path
         FROM pos WHERE p[i] = 'tests' AND (i < len(p) OR is_dir)),
libs AS (SELECT repo, lib_path, string_split(lib_path, '/')[-1] AS library FROM hits
         WHERE NOT list_has_any(string_split(lib_path, '/'), ['.venv', 'venv', 'env', '.env', 'site-packages']))
SELECT s.repo, count(*) FILTER (WHERE NOT is_dir) AS files, count(*) FILTER (WHERE is_dir) AS dir_rows,
       CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE NOT is_dir AND ends_with(path, '.py')) AS py_files,
       count(*) FILTER (WHERE NOT is_dir AND content IS NULL) AS unreadable,
       coalesce(max(l.n), 0) AS libraries, max(scanned_at) AS last_scanned_at
FROM snap s LEFT JOIN (SELECT repo, count(*) AS n FROM libs GROUP BY repo) l ON s.repo = l.repo
GROUP BY s.repo
