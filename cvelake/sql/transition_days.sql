-- Calendar days (UTC) from first none and first poc to first active; NULL when missing or negative.
WITH m AS (
  SELECT cve_id,
         CAST(timezone('UTC', min(CASE WHEN value = 'none' THEN observed_date END)) AS DATE) AS n,
         CAST(timezone('UTC', min(CASE WHEN value = 'poc' THEN observed_date END)) AS DATE) AS p,
         CAST(timezone('UTC', min(CASE WHEN value = 'active' THEN observed_date END)) AS DATE) AS a
  FROM exploitation_log GROUP BY cve_id)
SELECT cve_id,
       CAST(CASE WHEN datediff('day', n, a) >= 0 THEN datediff('day', n, a) END AS INTEGER) AS days_none_to_active,
       CAST(CASE WHEN datediff('day', p, a) >= 0 THEN datediff('day', p, a) END AS INTEGER) AS days_poc_to_active
FROM m
