SELECT *,
  regexp_extract(path, '[^/]*$') AS file_name,
  regexp_extract(path, '^([^/]*)/', 1) AS top_folder,
  CASE
    WHEN regexp_matches(lower(path), '\.(txt|text)$') THEN 'text'
    WHEN regexp_matches(lower(path), '\.(jpg|jpeg|png)$') THEN 'image'
    WHEN regexp_matches(lower(path), '\.pdf$') THEN 'pdf'
    ELSE 'unknown'
  END AS file_type,
  regexp_matches(path, '(^|/)[^./][^/]*\.(txt|text|jpg|jpeg|png|pdf)$') AS scanned
FROM invoice_files
