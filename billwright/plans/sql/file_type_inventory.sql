SELECT top_folder, file_type,
  count(*) AS file_count,
  count(DISTINCT file_name) AS name_count,
  count(*) FILTER (file_type <> 'unknown' AND NOT scanned) AS missed_count,
  contains(lower(top_folder), 'invoice') AS invoice_folder
FROM <<named_files>>
GROUP BY top_folder, file_type
