-- Catalog rows whose joined vendors contain "gmbh" or "networks", ignoring case.
SELECT json_extract_string(line, '$.cve_id') AS cve_id, json_extract_string(line, '$.vendor') AS value
FROM (SELECT line FROM export_lines WHERE shard BETWEEN 0 AND 11 AND trim(line, ' '||chr(9)||chr(10)||chr(13)) <> '')
WHERE contains(lower(json_extract_string(line, '$.vendor')), 'gmbh')
   OR contains(lower(json_extract_string(line, '$.vendor')), 'networks')
