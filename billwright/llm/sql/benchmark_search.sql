WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
),
counts AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
),
postings AS (SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS n FROM counts WHERE NOT is_item),
totals AS (SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings),
weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
    FROM postings, totals GROUP BY term, n_docs
),
scores AS (
    SELECT item.id AS item_id, doc_id, CAST(sum(
        item.tf * w * ((1000000000 * doc.tf) // (1000 * doc.tf + 12 * (100 - 25 + (25 * n * n_docs) // n_terms)))
    ) AS BIGINT) AS score
    FROM counts item JOIN weights USING (term) JOIN postings doc USING (term), totals
    WHERE item.is_item GROUP BY item.id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS "rank",
    doc_id, score
FROM scores WHERE score > 0 QUALIFY "rank" <= 20
