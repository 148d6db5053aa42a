SELECT doc_id,
  arg_min(COLUMNS(['supplier_type', 'supplier_name', 'account_number', 'invoice_number', 'invoice_date',
                   'goods_value', 'vat_amount', 'total_amount']), line_no),
  count(*)::INTEGER AS line_count,
  sum(invoice_value)::DECIMAL(28, 4) AS line_sum,
  list(struct_pack(line_no, product, qty, price, invoice_value) ORDER BY line_no) AS items
FROM <<typed_invoice_lines>>
GROUP BY doc_id
