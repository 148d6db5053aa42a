WITH purchases AS MATERIALIZED <<purchases>>
SELECT own.doc_id, own.line_no, own.product, own.supplier_type, own.price,
  other.supplier_type AS best_supplier,
  other.price AS best_price,
  round((own.price - other.price)::DECIMAL(20, 4) * own.qty, 4)::DECIMAL(28, 4) AS saving
FROM purchases AS own
JOIN purchases AS other
  ON other.product = own.product
  AND other.supplier_type <> own.supplier_type
  AND other.invoice_date BETWEEN own.invoice_date - 30 AND own.invoice_date
  AND other.price < own.price
QUALIFY row_number() OVER (PARTITION BY own.doc_id, own.line_no ORDER BY other.price, other.supplier_type) = 1
