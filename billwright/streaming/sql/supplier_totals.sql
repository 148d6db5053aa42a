SELECT supplier_type, line_count, document_count, net FROM <<monthly_supplier_spend>> WHERE level = 'supplier'
