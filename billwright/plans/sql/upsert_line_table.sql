WITH first_batch AS (
  SELECT doc_id, max(run_no) AS first_run
  FROM extracted_lines
  WHERE epoch_us(extracted_at) < epoch_us(TIMESTAMP '2024-01-01 00:00:00')
  GROUP BY doc_id
)
SELECT doc_id, line_no, run_no,
  CASE WHEN first_run IS NULL THEN 'inserted' WHEN first_run = run_no THEN 'kept' ELSE 'replaced' END AS action,
  source_file, invoice_number, qty, description, price, invoice_value
FROM <<current_lines>> LEFT JOIN first_batch USING (doc_id)
