-- One manifest row for the record set, at the fixed generation time the job uses by default.
SELECT '2026-09-01T00:00:00+00:00' AS generated_at, CAST(count(*) AS BIGINT) AS cve_count, 12 AS shard_count
FROM cve_store
