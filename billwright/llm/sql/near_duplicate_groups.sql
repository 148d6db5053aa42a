WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER three AS shingle FROM placed
    WINDOW three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER three = 3 OR place = 1
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id, other.doc_id AS partner FROM sized one JOIN sized other USING (shingle)
    WHERE one.doc_id != other.doc_id GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
),
reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, size AS n_shingles, (SELECT min(origin) FROM reached WHERE doc_id = sizes.doc_id) AS component_id
FROM sizes
