-- The stored record table with the later publication-days column added as NULL.
SELECT cve_id, state, date_reserved, date_published, date_updated, cvss_vector, cvss_score, cvss_severity,
       cvss_version, cvss_source, exploitation, automatable, technical_impact, ssvc_timestamp, kev_date_added,
       kev_reference, timezone('UTC', first_none_date) AS first_none_date,
       timezone('UTC', first_poc_date) AS first_poc_date, timezone('UTC', first_active_date) AS first_active_date,
       exploitation_left_censored, days_none_to_active, days_poc_to_active,
       CAST(NULL AS INTEGER) AS days_publish_to_active, raw_file_path, last_seen_sha,
       timezone('UTC', updated_at) AS updated_at
FROM cve_store
