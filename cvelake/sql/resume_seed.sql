-- Each record's value at its greatest seq.
SELECT cve_id, seq, value
FROM (SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY seq DESC) AS rn
      FROM (SELECT DISTINCT * FROM exploitation_log))
WHERE rn = 1
