-- Revisions of record files, one row per (seq, path).
SELECT DISTINCT seq, commit_sha, timezone('UTC', commit_ts) AS commit_ts, path, content
FROM revisions WHERE regexp_full_match(path, '[0-9]{4}/[^/]+/CVE-[0-9]{4}-[0-9]+\.json')
