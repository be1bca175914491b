-- Catalog rows actively exploited or with no exploitation assessment.
SELECT json_extract_string(line, '$.cve_id') AS cve_id, json_extract_string(line, '$.exploitation') AS value
FROM (SELECT line FROM export_lines WHERE shard BETWEEN 0 AND 11 AND trim(line, ' '||chr(9)||chr(10)||chr(13)) <> '')
WHERE json_extract_string(line, '$.exploitation') = 'active'
   OR coalesce(json_extract_string(line, '$.exploitation'), '') = ''
