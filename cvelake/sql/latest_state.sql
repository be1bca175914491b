-- Each record's value at its greatest observed date, ties broken by the greatest seq.
SELECT cve_id, value
FROM (SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY observed_date DESC, seq DESC) AS rn
      FROM (SELECT DISTINCT * FROM exploitation_log))
WHERE rn = 1
