-- Ids with exploitation history but no record row, with their distinct row count and latest value.
WITH d AS (SELECT DISTINCT * FROM exploitation_log),
last AS (SELECT cve_id, value FROM (
  SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY observed_date DESC, seq DESC) AS rn FROM d) WHERE rn = 1)
SELECT d.cve_id, CAST(count(*) AS BIGINT) AS history_rows, any_value(last.value) AS last_value
FROM d JOIN last USING (cve_id)
WHERE d.cve_id NOT IN (SELECT cve_id FROM cve_store)
GROUP BY d.cve_id
