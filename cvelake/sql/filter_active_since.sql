-- Currently active catalog rows first active from 2024-06-01 to 2026-12-31.
SELECT json_extract_string(line, '$.cve_id') AS cve_id, json_extract_string(line, '$.first_active_date') AS first_active_date
FROM (SELECT line FROM export_lines WHERE shard BETWEEN 0 AND 11 AND trim(line, ' '||chr(9)||chr(10)||chr(13)) <> '')
WHERE json_extract_string(line, '$.exploitation') = 'active'
  AND coalesce(json_extract_string(line, '$.first_active_date'), '') <> ''
  AND substr(json_extract_string(line, '$.first_active_date'), 1, 10) BETWEEN '2024-06-01' AND '2026-12-31'
