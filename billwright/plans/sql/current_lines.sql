SELECT DISTINCT * FROM extracted_lines QUALIFY run_no = max(run_no) OVER (PARTITION BY doc_id)
