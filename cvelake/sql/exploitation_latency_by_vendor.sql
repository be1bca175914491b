-- Per trimmed vendor: records, records ever active, and publication-to-activity day statistics.
WITH pairs AS (
  SELECT DISTINCT trim(vendor) AS vendor, cve_id FROM product_store WHERE length(trim(vendor)) > 0),
a AS (
  SELECT cve_id, CAST(timezone('UTC', min(observed_date)) AS DATE) AS active
  FROM exploitation_log WHERE value = 'active' GROUP BY cve_id),
s AS (
  SELECT cve_id,
         CASE WHEN regexp_full_match(substr(date_published, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(substr(date_published, 1, 10) AS DATE) END AS start
  FROM cve_store),
d AS (
  SELECT s.cve_id, a.active IS NOT NULL AS is_active,
         CASE WHEN datediff('day', s.start, a.active) < 0 THEN 0 ELSE datediff('day', s.start, a.active) END AS days
  FROM s LEFT JOIN a USING (cve_id))
SELECT p.vendor,
       count(*) AS records,
       count(CASE WHEN d.is_active THEN 1 END) AS ever_active,
       count(d.days) AS with_days,
       min(d.days) AS min_days,
       quantile_cont(d.days, 0.5) AS median_days,
       quantile_cont(d.days, 0.9) AS p90_days,
       max(d.days) AS max_days,
       avg(d.days) AS mean_days
FROM pairs p LEFT JOIN d USING (cve_id)
GROUP BY p.vendor
