SELECT * FROM <<typed_invoice_lines>>
WHERE product IS NOT NULL AND invoice_date IS NOT NULL AND qty > 0 AND price > 0 AND supplier_type <> 'unknown'
