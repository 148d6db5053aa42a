SELECT
  CASE grouping(supplier, period) WHEN 0 THEN 'month' WHEN 1 THEN 'supplier' ELSE 'total' END AS level,
  coalesce(supplier, 'all') AS supplier_type,
  coalesce(period, 'all') AS month,
  count(*) AS line_count,
  count(DISTINCT doc_id) AS document_count,
  coalesce(sum(invoice_value) FILTER (invoice_value > 0), 0)::DECIMAL(28, 4) AS billed,
  coalesce(sum(invoice_value) FILTER (invoice_value < 0), 0)::DECIMAL(28, 4) AS credited,
  coalesce(sum(invoice_value), 0)::DECIMAL(28, 4) AS net
FROM (
  SELECT doc_id, invoice_value, supplier_type AS supplier,
    coalesce(strftime(invoice_date, '%Y-%m'), 'undated') AS period
  FROM <<typed_invoice_lines>>
)
GROUP BY ROLLUP (supplier, period)
