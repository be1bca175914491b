-- Catalog rows whose weakness list contains CWE-79, ignoring case.
SELECT json_extract_string(line, '$.cve_id') AS cve_id, json_extract_string(line, '$.cwe') AS value
FROM (SELECT line FROM export_lines WHERE shard BETWEEN 0 AND 11 AND trim(line, ' '||chr(9)||chr(10)||chr(13)) <> '')
WHERE contains(lower(json_extract_string(line, '$.cwe')), 'cwe-79')
