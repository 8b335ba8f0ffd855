-- Every word of every post tested against every term, without an index.
WITH posts AS MATERIALIZED (
    SELECT site, dataset, post_id, title, post_date, url, [
        lower(word) FOR word IN
        regexp_extract_all(nfc_normalize(concat_ws(' ', title, content)), '[\p{L}\p{Nd}]+')
    ] AS words
    FROM post_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY site, dataset, post_id ORDER BY crawled_at DESC, snapshot_id DESC
    ) = 1
), terms AS (
    SELECT search, unnest(string_split(lower(search), ' ')) AS term
    FROM unnest(['AI', 'junior SQL', 'remote AI offer', '돔금콤픈']) AS typed(search)
), hits AS (
    SELECT search, term, site, dataset, post_id, title, post_date, url, size, count(*) AS f
    FROM (SELECT * EXCLUDE words, len(words) AS size, unnest(words) AS word FROM posts)
    JOIN terms ON starts_with(word, term)
    WHERE regexp_full_match(word[length(term) + 1:], '[가-힣]*')
    GROUP BY ALL
), totals AS (
    SELECT count(*) AS all_posts, avg(len(words)) AS mean_size FROM posts
)
SELECT search, site, dataset, post_id, title, post_date, url, count(*)::INT AS terms_matched,
    sum(
        ln(1 + (all_posts - holders + 0.5) / (holders + 0.5))
        * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean_size))
    ) AS score
FROM (SELECT *, count(*) OVER (PARTITION BY search, term) AS holders FROM hits), totals
GROUP BY ALL
