-- Days from the UTC date of first activity to the listing date as written, per listed record.
WITH a AS (
  SELECT cve_id, min(CASE WHEN value = 'active' THEN observed_date END) AS first_active_date
  FROM exploitation_log GROUP BY cve_id),
s AS (
  SELECT cve_id, kev_date_added,
         CASE WHEN regexp_full_match(substr(kev_date_added, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(substr(kev_date_added, 1, 10) AS DATE) END AS listed
  FROM cve_store)
SELECT s.cve_id, s.kev_date_added, timezone('UTC', a.first_active_date) AS first_active_date,
       CAST(datediff('day', CAST(timezone('UTC', a.first_active_date) AS DATE), s.listed) AS INTEGER)
         AS days_active_to_listing
FROM s LEFT JOIN a USING (cve_id)
WHERE s.listed IS NOT NULL
