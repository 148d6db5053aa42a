WITH pages AS (SELECT DISTINCT ON (file_id, page_no) * FROM page_reads),
readings AS (
  SELECT file_id,
    trim(first(vision_text ORDER BY page_no), <<white_space>>) AS vision,
    string_agg(native_text, '' ORDER BY page_no) AS native,
    string_agg(backup_text, '' ORDER BY page_no) AS backup,
    string_agg(
      coalesce(list_aggregate([line.text FOR line IN ocr_lines], 'string_agg', chr(10)), '') || repeat(chr(10), 2),
      '' ORDER BY page_no
    ) FILTER (ocr_lines IS NOT NULL) AS ocr
  FROM pages GROUP BY file_id
)
SELECT file_id,
  CASE
    WHEN file_type = 'text' THEN text
    WHEN file_type = 'image' THEN vision
    WHEN trim(native, <<white_space>>) != '' THEN native
    WHEN trim(backup, <<white_space>>) != '' THEN backup
    ELSE ocr
  END AS assembled
FROM <<named_files>> LEFT JOIN readings USING (file_id)
WHERE file_type != 'unknown'
