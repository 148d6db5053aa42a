SELECT file_name, arg_max(file_id, path) AS file_id, max(path) AS path, count(*) - 1 AS displaced_count
FROM <<named_files>>
WHERE scanned
GROUP BY file_name
