-- Every document scored for every item, without an index.
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), counts AS (
    SELECT side, id, term, count(*) AS tf
    FROM (
        SELECT side, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf,
        sum(tf) OVER (PARTITION BY id) AS own_length,
        count(*) OVER (PARTITION BY term) AS df
    FROM counts WHERE side = 'document'
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS length FROM postings
), scores AS (
    SELECT items.id AS item_id, doc_id, sum(
        items.tf * floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * postings.tf
            // (1000 * postings.tf + 8 * (25 + 75 * own_length * documents // length)))
    )::BIGINT AS score
    FROM counts AS items JOIN postings USING (term), corpus
    WHERE side = 'item'
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
