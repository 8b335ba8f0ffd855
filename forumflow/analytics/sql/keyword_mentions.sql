-- The monthly share of each dataset's posts that mention each keyword.
WITH posts AS (
    SELECT * FROM post_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY site, dataset, post_id ORDER BY crawled_at DESC, snapshot_id DESC) = 1
), tested AS (
    SELECT dataset, date_trunc('month', post_date)::DATE AS post_month, views,
           unnest(['ai', 'remote', 'junior', 'offer', 'contract']) AS keyword,
           [lower(run) FOR run IN regexp_extract_all(concat_ws(' ', title, content), '[A-Za-z0-9]+')]
               AS runs
    FROM posts
    WHERE post_date IS NOT NULL
)
SELECT dataset, post_month, keyword, count(*) AS posts,
       count(*) FILTER (list_contains(runs, keyword)) AS mentions,
       mentions / count(*) AS mention_share,
       coalesce(sum(views) FILTER (list_contains(runs, keyword)), 0)::BIGINT AS views
FROM tested
GROUP BY dataset, post_month, keyword
