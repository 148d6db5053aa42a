WITH RECURSIVE lines AS (
  SELECT file_id, line_no, line, lower(trim(line, <<white_space>>)) AS plain
  FROM (
    SELECT file_id, unnest(own) AS line, generate_subscripts(own, 1) AS line_no
    FROM (SELECT file_id, regexp_extract_all(assembled, '[^\n]*\n|[^\n]+') AS own FROM <<assembled_texts>>)
  )
),
marked AS (
  SELECT *,
    min(line_no) FILTER (regexp_matches(plain, '^(qty|quantity|units|shipped)($|[\t-\r\x{85}\pZ])'))
      OVER (PARTITION BY file_id) AS heading_no,
    count(*) FILTER (line_no = 1 OR NOT regexp_matches(plain, '^(batch|lot|exp|$)'))
      OVER (PARTITION BY file_id ORDER BY line_no) AS block_no
  FROM lines
),
heads AS (
  SELECT file_id, string_agg(line, '' ORDER BY line_no) AS head FROM marked
  WHERE line_no <= heading_no GROUP BY file_id HAVING 2 * length(head) <= 12000
),
blocks AS MATERIALIZED (
  SELECT file_id, block_no, string_agg(line, '' ORDER BY line_no) AS block, coalesce(any_value(head), '') AS head
  FROM marked LEFT JOIN heads USING (file_id) GROUP BY file_id, block_no
),
packed AS (
  SELECT file_id, block_no, 1 AS part_no, length(block) AS used FROM blocks WHERE block_no = 1
  UNION ALL
  SELECT blocks.file_id, blocks.block_no, part_no + (used + length(block) > 12000)::INTEGER,
    if(used + length(block) > 12000, length(head), used) + length(block)
  FROM packed JOIN blocks ON blocks.file_id = packed.file_id AND blocks.block_no = packed.block_no + 1
)
SELECT file_id, part_no, if(part_no = 1, '', any_value(head)) AS context,
  string_agg(block, '' ORDER BY block_no) AS body, max(used) > 12000 AS oversized
FROM packed JOIN blocks USING (file_id, block_no) GROUP BY file_id, part_no
