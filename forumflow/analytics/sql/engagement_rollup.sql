-- Posts, coverage, counters and median views by dataset, category and month, with subtotals.
WITH posts AS (
    SELECT * FROM post_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY site, dataset, post_id ORDER BY crawled_at DESC, snapshot_id DESC) = 1
), dated AS (
    SELECT * EXCLUDE (dataset, category), dataset AS level_1,
           coalesce(regexp_replace(category, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS level_2,
           strftime(post_date, '%Y-%m') AS level_3
    FROM posts
    WHERE post_date IS NOT NULL
)
SELECT (3 - bit_count(grouping(level_1, level_2, level_3)))::INTEGER AS depth,
       coalesce(level_1, '*') AS dataset,
       coalesce(level_2, '*') AS category,
       coalesce(level_3, '*') AS post_month,
       count(*) AS posts,
       count(*) FILTER (content <> '') AS with_content,
       coalesce(sum(views), 0)::BIGINT AS views,
       coalesce(sum(likes), 0)::BIGINT AS likes,
       coalesce(sum(dislikes), 0)::BIGINT AS dislikes,
       coalesce(sum(comments), 0)::BIGINT AS comments,
       median(views) AS median_views
FROM dated
GROUP BY ROLLUP (level_1, level_2, level_3)
