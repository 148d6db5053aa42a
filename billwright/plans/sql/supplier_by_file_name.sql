SELECT file_id, coalesce(arg_min(supplier_type, rule_id), 'unknown') AS supplier_type, min(rule_id) AS rule_id
FROM <<named_files>> AS files
LEFT JOIN (FROM supplier_rules WHERE applies_to = 'name') AS rules
  ON contains(replace(lower(file_name), ' ', '_'), pattern)
GROUP BY file_id
