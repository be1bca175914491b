-- Record files of the tree: four-digit year folder, one bucket folder, CVE-<year>-<n>.json.
SELECT path, content FROM record_files WHERE regexp_full_match(path, '[0-9]{4}/[^/]+/CVE-[0-9]{4}-[0-9]+\.json')
