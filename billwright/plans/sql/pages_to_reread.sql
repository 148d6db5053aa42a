WITH facts AS (
  SELECT DISTINCT file_id, page_no,
    trim(coalesce(native_text, ''), <<white_space>>) <> '' AS has_native,
    trim(coalesce(backup_text, ''), <<white_space>>) <> '' AS has_backup,
    list_filter(coalesce(ocr_lines, []), lambda line: trim(line.text, <<white_space>>) <> '') AS recognized
  FROM page_reads
  WHERE file_id IN (SELECT file_id FROM <<named_files>> WHERE file_type = 'pdf')
), sourced AS (
  SELECT *,
    CASE WHEN bool_or(has_native) OVER whole_file THEN 'native'
         WHEN bool_or(has_backup) OVER whole_file THEN 'backup' ELSE 'ocr' END AS source
  FROM facts
  WINDOW whole_file AS (PARTITION BY file_id)
)
SELECT file_id, page_no, source,
  CASE
    WHEN source = 'native' AND NOT has_native OR source = 'backup' AND NOT has_backup THEN 'blank'
    WHEN source = 'ocr' AND len(recognized) = 0 THEN 'blank'
    WHEN source = 'ocr' AND 4 * len(list_filter(recognized, lambda line: line.confidence < 0.7)) >= len(recognized)
      THEN 'unsure'
  END AS problem
FROM sourced
WHERE problem IS NOT NULL
