UNPIVOT (
  SELECT DISTINCT doc_id, run_no, line_no, coalesce(nullif(supplier_type, ''), 'unknown') AS supplier,
    trim(
      coalesce(COLUMNS(* EXCLUDE (doc_id, run_no, line_no, extracted_at, folder, source_file, supplier_type)), ''),
      <<white_space>>)
  FROM extracted_lines
) ON COLUMNS(* EXCLUDE (doc_id, run_no, line_no, supplier)) INTO NAME column_name VALUE cell
