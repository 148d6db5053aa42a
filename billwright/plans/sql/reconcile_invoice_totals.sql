SELECT doc_id,
  (line_sum - goods_value)::DECIMAL(28, 4) AS goods_gap,
  (goods_value + vat_amount - total_amount)::DECIMAL(28, 4) AS total_gap,
  CASE
    WHEN goods_gap IS NULL OR total_gap IS NULL THEN 'incomplete'
    WHEN len(list_filter(items, lambda item: item.invoice_value IS NULL)) > 0 THEN 'incomplete'
    WHEN abs(goods_gap) > 0.01 THEN 'lines_differ'
    WHEN abs(total_gap) > 0.01 THEN 'total_differs'
    ELSE 'ok'
  END AS status
FROM <<nest_lines_into_invoices>>
