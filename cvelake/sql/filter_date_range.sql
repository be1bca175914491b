-- Catalog rows published from 2024-01-01 to 2025-06-30 inclusive, comparing the date as written.
SELECT json_extract_string(line, '$.cve_id') AS cve_id, json_extract_string(line, '$.date_published') AS value
FROM (SELECT line FROM export_lines WHERE shard BETWEEN 0 AND 11 AND trim(line, ' '||chr(9)||chr(10)||chr(13)) <> '')
WHERE coalesce(json_extract_string(line, '$.date_published'), '') <> ''
  AND substr(json_extract_string(line, '$.date_published'), 1, 10) BETWEEN '2024-01-01' AND '2025-06-30'
