-- Rows passing the default search filters, and all rows.
SELECT CAST(count(*) FILTER (WHERE
         (json_extract_string(line, '$.technical_impact') = 'total'
          OR coalesce(json_extract_string(line, '$.technical_impact'), '') = '')
     AND contains(lower(coalesce(json_extract_string(line, '$.product'), '')), 'a')
     AND json_extract_string(line, '$.product') IS NOT NULL
     AND CAST(json_extract(line, '$.cvss_score') AS DOUBLE) >= 4
     AND coalesce(json_extract_string(line, '$.date_published'), '') <> ''
     AND substr(json_extract_string(line, '$.date_published'), 1, 10) >= '2023-01-01') AS BIGINT) AS matched,
       CAST(count(*) AS BIGINT) AS total
FROM (SELECT line FROM export_lines WHERE shard BETWEEN 0 AND 11 AND trim(line, ' '||chr(9)||chr(10)||chr(13)) <> '')
