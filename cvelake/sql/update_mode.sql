-- What an update run does from the stored cursor to the tip.
WITH c AS (SELECT (SELECT value FROM run_meta WHERE key = 'last_processed_sha') AS sha),
s AS (SELECT max(seq) AS since FROM revisions, c WHERE commit_sha = c.sha),
t AS (SELECT max(seq) AS until FROM revisions)
SELECT CASE WHEN c.sha IS NULL THEN 'backfill' WHEN s.since >= t.until THEN 'noop' ELSE 'delta' END AS mode,
       CAST(s.since AS BIGINT) AS since_seq, CAST(t.until AS BIGINT) AS until_seq
FROM c, s, t
