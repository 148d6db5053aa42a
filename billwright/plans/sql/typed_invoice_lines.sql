WITH stripped AS (
  SELECT doc_id, line_no, trim(COLUMNS(* EXCLUDE (doc_id, line_no, run_no, extracted_at)), <<white_space>>)
  FROM <<current_lines>>
), cells AS (
  SELECT * FROM (UNPIVOT stripped ON COLUMNS(* EXCLUDE (doc_id, line_no)) INTO NAME field VALUE cell)
  WHERE lower(cell) NOT IN ('', 'nan', 'none', 'null', 'n/a')
), pieces AS (
  SELECT *,
    regexp_replace(cell, '^-(.*)$|^\((.*)\)$', '\1\2') AS magnitude,
    CASE
      WHEN regexp_full_match(cell, '\d{1,2}[./-]\d{1,2}[./-](\d\d){1,2}')
        THEN list_reverse(regexp_extract_all(cell, '\d+'))
      WHEN regexp_full_match(cell, '\d{4}[./-]\d{1,2}[./-]\d{1,2}') THEN regexp_extract_all(cell, '\d+')
      WHEN regexp_full_match(cell, '\d{8}') THEN [cell[5:8], cell[3:4], cell[1:2]]
    END AS ymd,
    ymd[1]::INTEGER + if(length(ymd[1]) = 2, 2000, 0) AS full_year,
    regexp_extract_all(lower(if(field = 'description', cell, NULL)), '[^' || <<white_space>> || ']+') AS words
  FROM cells
), readings AS (
  SELECT doc_id, line_no, field, cell,
    CASE WHEN regexp_full_match(magnitude, '[€£$]?(\d{1,9}|\d{1,3}(,\d{3}){1,2})(\.\d{1,4})?%?')
      THEN (if(magnitude = cell, '', '-') || regexp_replace(magnitude, '[^0-9.]', '', 'g'))::DECIMAL(18, 4)
    END AS amount,
    CASE WHEN full_year BETWEEN 1900 AND 2099
      THEN try(make_date(full_year, ymd[2]::INTEGER, ymd[3]::INTEGER))
    END AS real_day,
    array_to_string(
      words[:least(list_position(words, 'batch'), list_position(words, 'batch:'), len(words) + 1) - 1], ' '
    ) AS before_batch
  FROM pieces
)
SELECT doc_id, line_no,
  coalesce(max(cell) FILTER (field = 'supplier_type'), 'unknown') AS supplier_type,
  max(lower(cell)) FILTER (field = 'supplier_name') AS supplier_name,
  max(upper(cell)) FILTER (field = 'account_number') AS account_number,
  max(upper(cell)) FILTER (field = 'invoice_number') AS invoice_number,
  max(real_day) FILTER (field = 'invoice_date') AS invoice_date,
  max(nullif(before_batch, '')) AS product,
  max(amount) FILTER (field = 'qty') AS qty,
  max(amount) FILTER (field = 'price') AS price,
  max(amount) FILTER (field = 'discount') AS discount,
  max(amount) FILTER (field = 'invoice_value') AS invoice_value,
  max(amount) FILTER (field = 'vat_rate_percent') AS vat_rate_percent,
  max(amount) FILTER (field = 'goods_value') AS goods_value,
  max(amount) FILTER (field = 'vat_amount') AS vat_amount,
  max(amount) FILTER (field = 'total_amount') AS total_amount,
  max(upper(cell)) FILTER (field = 'batch') AS batch,
  max(real_day) FILTER (field = 'expiry_date') AS expiry_date
FROM (SELECT doc_id, line_no FROM stripped) LEFT JOIN readings USING (doc_id, line_no)
GROUP BY doc_id, line_no
