-- Documents that are equal without white space; the longest, then the first, stays.
WITH keyed AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS key
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY key ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY key) AS group_size,
       doc_id = keep_id AS kept,
       sha256(key) AS text_sha256
FROM keyed
