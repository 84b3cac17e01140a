-- Files scanned more than once and whether the bytes changed.
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entry_id) AS k FROM source_entries
                          WHERE NOT is_dir) WHERE k = 1),
g AS (SELECT repo, path, count(*) AS scans, min(scanned_at) AS first_scanned_at, max(scanned_at) AS last_scanned_at,
             arg_min(entry_id, (scanned_at, -entry_id)) AS first_id, arg_max(entry_id, (scanned_at, entry_id)) AS last_id,
             max(entry_id) AS max_id
      FROM f GROUP BY repo, path HAVING count(*) >= 2)
SELECT g.repo, g.path, scans, first_scanned_at, last_scanned_at,
       (a.content IS DISTINCT FROM b.content) AS changed, (last_id < max_id) AS out_of_order
FROM g JOIN f a ON a.entry_id = g.first_id JOIN f b ON b.entry_id = g.last_id
