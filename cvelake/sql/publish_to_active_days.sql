-- Days from the publication date as written to the UTC date of first activity; negative becomes 0.
WITH a AS (
  SELECT cve_id, CAST(timezone('UTC', min(observed_date)) AS DATE) AS active
  FROM exploitation_log WHERE value = 'active' GROUP BY cve_id),
s AS (
  SELECT cve_id,
         CASE WHEN regexp_full_match(substr(date_published, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(substr(date_published, 1, 10) AS DATE) END AS start
  FROM cve_store)
SELECT s.cve_id,
       CAST(CASE WHEN datediff('day', s.start, a.active) < 0 THEN 0 ELSE datediff('day', s.start, a.active) END AS INTEGER)
         AS days_publish_to_active
FROM s LEFT JOIN a USING (cve_id)
