SELECT account_number,
  year(invoice_date) || '-Q' || quarter(invoice_date) AS quarter,
  vat_rate_percent,
  count(*) AS line_count,
  sum(invoice_value)::DECIMAL(28, 4) AS net,
  round(sum(invoice_value) * vat_rate_percent * 0.01, 2)::DECIMAL(28, 2) AS vat_due
FROM <<typed_invoice_lines>>
WHERE COLUMNS(['account_number', 'invoice_date', 'vat_rate_percent', 'invoice_value']) IS NOT NULL
GROUP BY 1, 2, 3
