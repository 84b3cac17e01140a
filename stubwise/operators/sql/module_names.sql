-- Dotted module name of every Python file row of the snapshot.
WITH snap AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo, path ORDER BY scanned_at DESC, entry_id DESC) AS rn
                 FROM source_entries) WHERE rn = 1)
SELECT repo, path, regexp_replace(replace(path, '/', '.'), '\.py$', '') AS fqn
FROM snap WHERE NOT is_dir AND ends_with(path, '.py')
