WITH traced AS (
  SELECT *, count(DISTINCT expiry_date) OVER (PARTITION BY product, batch) > 1 AS disputed
  FROM <<typed_invoice_lines>>
  WHERE COLUMNS(['product', 'batch', 'account_number']) IS NOT NULL
)
SELECT product, batch, account_number,
  coalesce(sum(qty), 0)::DECIMAL(28, 4) AS net_qty,
  count(DISTINCT doc_id) AS document_count,
  min(invoice_date) AS first_date,
  max(invoice_date) AS last_date,
  min(expiry_date) AS expiry_date,
  bool_or(disputed) AS expiry_conflict,
  min(expiry_date) <= max(invoice_date) + 180 AS short_dated
FROM traced
GROUP BY product, batch, account_number
