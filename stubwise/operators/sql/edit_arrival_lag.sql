-- Per repository: edits, edits over an hour late, and the arrival lag in seconds.
WITH e AS (SELECT *, (epoch_us(received_at) - epoch_us(edited_at)) / 1e6 AS lag
           FROM (SELECT *, row_number() OVER (PARTITION BY edit_id) AS k FROM file_edits) WHERE k = 1)
SELECT repo, count(*) AS edits, count(*) FILTER (WHERE lag > 3600) AS late_edits,
       max(lag) AS max_lag_s, avg(lag) AS mean_lag_s
FROM e GROUP BY repo
