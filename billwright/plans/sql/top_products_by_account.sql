SELECT account_number,
  row_number() OVER (PARTITION BY account_number ORDER BY sum(invoice_value) DESC, product)::INTEGER AS place,
  product,
  sum(invoice_value)::DECIMAL(28, 4) AS spend,
  count(*) AS line_count,
  count(DISTINCT supplier_type) AS supplier_count
FROM <<typed_invoice_lines>>
WHERE COLUMNS(['account_number', 'product', 'invoice_value']) IS NOT NULL
GROUP BY account_number, product
QUALIFY place <= 5
