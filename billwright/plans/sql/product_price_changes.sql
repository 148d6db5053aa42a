WITH daily AS (
  SELECT supplier_type, product, invoice_date, last(price ORDER BY doc_id, line_no) AS price
  FROM <<purchases>>
  GROUP BY supplier_type, product, invoice_date
), compared AS (
  SELECT *, lag(invoice_date) OVER history AS previous_date, lag(price) OVER history AS previous_price
  FROM daily
  WINDOW history AS (PARTITION BY supplier_type, product ORDER BY invoice_date)
)
SELECT *, (price - previous_price)::DOUBLE / previous_price::DOUBLE AS change_ratio
FROM compared
WHERE price <> previous_price
