-- True when a record's earliest change (observed date, then seq) has no previous value and is not none.
SELECT cve_id, (previous_value IS NULL AND value IS DISTINCT FROM 'none') AS exploitation_left_censored
FROM (SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY observed_date, seq) AS rn
      FROM (SELECT DISTINCT * FROM exploitation_log))
WHERE rn = 1
