-- Catalog rows with a primary score of at least 7.
SELECT json_extract_string(line, '$.cve_id') AS cve_id, CAST(json_extract(line, '$.cvss_score') AS DOUBLE) AS cvss_score
FROM (SELECT line FROM export_lines WHERE shard BETWEEN 0 AND 11 AND trim(line, ' '||chr(9)||chr(10)||chr(13)) <> '')
WHERE CAST(json_extract(line, '$.cvss_score') AS DOUBLE) >= 7
