-- The snapshot with every edit not older than the path's scan merged on top.
WITH snap AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo, path ORDER BY scanned_at DESC, entry_id DESC) AS rn
                 FROM source_entries) WHERE rn = 1),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY edit_id) AS k FROM file_edits) WHERE k = 1),
applied AS (
  SELECT e.* FROM e LEFT JOIN snap s ON e.repo = s.repo AND e.path = s.path
  WHERE s.path IS NULL OR e.edited_at >= s.scanned_at),
last_edit AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo, path ORDER BY edited_at DESC, edit_id DESC) AS rn
                 FROM applied) WHERE rn = 1)
SELECT repo, path, false AS is_dir, content, CAST(octet_length(content) AS BIGINT) AS size_bytes,
       edited_at AS modified_at, 'edit' AS origin, edit_id AS origin_id, edited_at AS updated_at
FROM last_edit WHERE op <> 'delete'
UNION ALL
SELECT s.repo, s.path, s.is_dir, s.content, s.size_bytes, s.modified_at, 'scan', s.entry_id, s.scanned_at
FROM snap s WHERE NOT EXISTS (SELECT 1 FROM last_edit l WHERE l.repo = s.repo AND l.path = s.path)
