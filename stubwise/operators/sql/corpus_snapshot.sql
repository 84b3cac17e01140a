-- Latest scan of every (repo, path); ties go to the greater entry_id.
SELECT repo, path, is_dir, content, size_bytes, modified_at, scanned_at, entry_id,
       CASE WHEN is_dir THEN 'dir' WHEN content IS NULL THEN 'unreadable' ELSE 'ok' END AS read_status
FROM (SELECT *, row_number() OVER (PARTITION BY repo, path ORDER BY scanned_at DESC, entry_id DESC) AS rn
      FROM source_entries)
WHERE rn = 1
