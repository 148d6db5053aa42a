WITH counts AS (
  SELECT supplier, column_name, count(*) AS line_count,
    count(*) FILTER (lower(cell) NOT IN ('', 'nan', 'none', 'null', 'n/a')) AS filled_count
  FROM (FROM <<archive_cells>> QUALIFY run_no = max(run_no) OVER (PARTITION BY doc_id))
  GROUP BY supplier, column_name
)
SELECT supplier AS supplier_type, column_name,
  list_contains(
    coalesce(expected_columns, (SELECT expected_columns FROM supplier_templates WHERE supplier_type = 'unknown')),
    column_name) AS expected,
  line_count, filled_count, filled_count / line_count AS fill_rate
FROM counts LEFT JOIN supplier_templates AS templates ON templates.supplier_type = supplier
