-- First time each exploitation state was seen per record.
SELECT cve_id,
       timezone('UTC', min(CASE WHEN value = 'none' THEN observed_date END)) AS first_none_date,
       timezone('UTC', min(CASE WHEN value = 'poc' THEN observed_date END)) AS first_poc_date,
       timezone('UTC', min(CASE WHEN value = 'active' THEN observed_date END)) AS first_active_date
FROM exploitation_log
GROUP BY cve_id
