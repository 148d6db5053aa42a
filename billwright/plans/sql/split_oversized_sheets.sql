WITH numbered AS (
  SELECT doc_id, line_no, coalesce(nullif(supplier_type, ''), 'unknown') AS supplier,
    row_number() OVER (PARTITION BY supplier ORDER BY doc_id, line_no) - 1 AS lines_before
  FROM <<current_lines>>
)
SELECT doc_id, line_no, supplier AS supplier_type,
  lines_before // 1000 + 1 AS sheet_no,
  (lines_before % 1000 + 1)::INTEGER AS row_no
FROM numbered
