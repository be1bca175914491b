-- Every record file as it stood at the stored cursor's commit; deleted files are absent.
WITH c AS (SELECT max(r.seq) AS at FROM revisions r JOIN run_meta m
             ON m.key = 'last_processed_sha' AND r.commit_sha = m.value),
l AS (SELECT path, seq, content,
             row_number() OVER (PARTITION BY path ORDER BY seq DESC) AS rn
      FROM revisions, c WHERE seq <= c.at AND regexp_full_match(path, '[0-9]{4}/[^/]+/CVE-[0-9]{4}-[0-9]+\.json'))
SELECT path, seq, content FROM l WHERE rn = 1 AND content IS NOT NULL
