SELECT doc_id,
  min(doc_id) OVER copies AS original_id,
  count(*) OVER copies AS copy_count,
  invoice_number,
  total_amount,
  total_amount = first_value(total_amount) OVER (copies ORDER BY doc_id) AS same_total
FROM <<nest_lines_into_invoices>>
WHERE supplier_name IS NOT NULL AND invoice_number IS NOT NULL
WINDOW copies AS (PARTITION BY supplier_name, invoice_number)
QUALIFY doc_id > original_id
