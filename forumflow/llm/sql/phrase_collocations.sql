-- Every phrase of up to four words spelled out and counted, without fingerprints.
WITH pieces AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^.,;:!?\x0A-\x0D]+'
        )) AS piece
        FROM documents
    )
), frequent AS MATERIALIZED (
    SELECT lang, phrase, size, string_split(phrase, ' ') AS words, count(*) AS a
    FROM (
        SELECT lang, size, unnest([
            array_to_string(words[start : start + size - 1], ' ')
            FOR start IN range(1, len(words) - size + 2)
        ]) AS phrase
        FROM pieces, range(1, 5) AS sizes(size)
    )
    GROUP BY lang, phrase, size HAVING a >= 30
), cuts AS MATERIALIZED (
    SELECT lang, phrase, a, cut,
        array_to_string(words[:cut], ' ') AS head, array_to_string(words[cut + 1:], ' ') AS rest
    FROM frequent JOIN range(1, 4) AS places(cut) ON cut < size
), weakest_cuts AS (
    SELECT cuts.lang, cuts.phrase, cuts.a, heads.a AS l, rests.a AS r,
        (2000000 * cuts.a::HUGEINT // (heads.a + rests.a))::BIGINT AS score
    FROM cuts
    JOIN frequent AS heads ON heads.lang = cuts.lang AND heads.phrase = head
    JOIN frequent AS rests ON rests.lang = cuts.lang AND rests.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
), inner_phrases AS (
    SELECT lang, array_to_string(words[start : start + length - 1], ' ') AS phrase, a
    FROM frequent, range(1, 4) AS starts(start), range(2, 4) AS lengths(length)
    WHERE length < size AND start + length - 1 <= size
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest_cuts AS own JOIN totals USING (lang)
WHERE NOT EXISTS (
    FROM inner_phrases AS longer
    WHERE longer.lang = own.lang AND longer.phrase = own.phrase AND 100 * longer.a >= 80 * own.a
)
QUALIFY rank <= 2000
