WITH runs AS (
  SELECT doc_id, list_sort(list(DISTINCT run_no))[-2] AS old_run, max(run_no) AS new_run
  FROM extracted_lines
  GROUP BY doc_id
  HAVING count(DISTINCT run_no) > 1
), cells AS (
  SELECT * FROM <<archive_cells>> JOIN runs USING (doc_id)
)
SELECT doc_id, line_no, old_run, new_run,
  CASE WHEN count(earlier.cell) = 0 THEN 'added' WHEN count(later.cell) = 0 THEN 'removed' ELSE 'changed' END AS change,
  coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (earlier.cell <> later.cell), '') AS changed_columns
FROM (FROM cells WHERE run_no = old_run) AS earlier
FULL JOIN (FROM cells WHERE run_no = new_run) AS later USING (doc_id, line_no, old_run, new_run, column_name)
WHERE earlier.cell IS DISTINCT FROM later.cell
GROUP BY doc_id, line_no, old_run, new_run
