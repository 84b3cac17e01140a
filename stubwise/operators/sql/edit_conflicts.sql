-- (repo, path, edited_at) stamped on two or more distinct edits.
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY edit_id) AS k FROM file_edits) WHERE k = 1)
SELECT repo, path, edited_at, count(*) AS edits, max(edit_id) AS winner_edit_id,
       CAST(count(DISTINCT content) + max(CASE WHEN content IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_contents,
       list_sort(list(DISTINCT op)) AS ops
FROM e GROUP BY repo, path, edited_at HAVING count(*) >= 2
