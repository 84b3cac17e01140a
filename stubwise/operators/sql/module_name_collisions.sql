-- Module names held by two or more paths, with the greatest path.
WITH snap AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo, path ORDER BY scanned_at DESC, entry_id DESC) AS rn
                 FROM source_entries) WHERE rn = 1),
m AS (SELECT repo, path, regexp_replace(replace(path, '/', '.'), '\.py$', '') AS fqn
      FROM snap WHERE NOT is_dir AND ends_with(path, '.py'))
SELECT repo, fqn, list_sort(list(path)) AS paths, max(path) AS resolved_path
FROM m GROUP BY repo, fqn HAVING count(*) >= 2
