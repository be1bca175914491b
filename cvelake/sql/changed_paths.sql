-- Record paths whose content differs between the trees at the stored cursor and at the tip.
WITH c AS (SELECT max(r.seq) AS since FROM revisions r JOIN run_meta m
             ON m.key = 'last_processed_sha' AND r.commit_sha = m.value),
rec AS (SELECT * FROM revisions WHERE regexp_full_match(path, '[0-9]{4}/[^/]+/CVE-[0-9]{4}-[0-9]+\.json')),
old AS (SELECT path, content FROM (SELECT path, content, row_number() OVER (PARTITION BY path ORDER BY seq DESC) rn
        FROM rec, c WHERE seq <= c.since) WHERE rn = 1),
new AS (SELECT path, content FROM (SELECT path, content, row_number() OVER (PARTITION BY path ORDER BY seq DESC) rn
        FROM rec) WHERE rn = 1)
SELECT coalesce(new.path, old.path) AS path
FROM new FULL OUTER JOIN old ON new.path = old.path
WHERE new.content IS DISTINCT FROM old.content
