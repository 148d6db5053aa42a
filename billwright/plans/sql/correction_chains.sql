WITH RECURSIVE first_lines AS (
  SELECT doc_id,
    lower(trim(COLUMNS(['invoice_type', 'invoice_number', 'our_ref', 'account_number']), <<white_space>>))
  FROM <<current_lines>>
  QUALIFY line_no = min(line_no) OVER (PARTITION BY doc_id)
), corrections AS (
  SELECT * FROM first_lines
  WHERE invoice_type IN ('credit', 'reissue')
    AND COLUMNS(['our_ref', 'account_number']) NOT IN ('', 'nan', 'none', 'null', 'n/a')
), parents AS (
  SELECT own.doc_id, min(other.doc_id) AS parent_id
  FROM corrections AS own
  JOIN first_lines AS other
    ON other.account_number = own.account_number AND other.invoice_number = own.our_ref AND other.doc_id <> own.doc_id
  GROUP BY own.doc_id
), descent AS (
  SELECT doc_id, doc_id AS root_id, 0 AS depth FROM first_lines ANTI JOIN parents USING (doc_id)
  UNION ALL
  SELECT parents.doc_id, root_id, depth + 1 FROM descent JOIN parents ON parents.parent_id = descent.doc_id
)
SELECT doc_id, parent_id, root_id, depth
FROM first_lines LEFT JOIN parents USING (doc_id) LEFT JOIN descent USING (doc_id)
