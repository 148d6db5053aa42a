SELECT folder,
  row_number() OVER (whole_folder ORDER BY doc_id, line_no)::INTEGER AS place,
  count(*) OVER whole_folder AS line_count,
  count(DISTINCT doc_id) OVER whole_folder AS document_count,
  doc_id, line_no, qty, description, price, invoice_number, invoice_date, supplier_type
FROM (SELECT * REPLACE (coalesce(folder, '') AS folder) FROM <<current_lines>>)
WINDOW whole_folder AS (PARTITION BY folder)
QUALIFY place <= 2
