-- Each author's activity and reception on each site.
WITH posts AS (
    SELECT * FROM post_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY site, dataset, post_id ORDER BY crawled_at DESC, snapshot_id DESC) = 1
), signed AS (
    SELECT * REPLACE (regexp_replace(author, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS author) FROM posts
)
SELECT site, author, count(*) AS posts,
       coalesce(sum(views), 0)::BIGINT AS views,
       coalesce(sum(likes), 0)::BIGINT AS likes,
       coalesce(sum(comments), 0)::BIGINT AS comments,
       min(post_date) AS first_date, max(post_date) AS last_date,
       count(DISTINCT post_date) AS active_days,
       count(*) / sum(count(*)) OVER (PARTITION BY site) AS site_share
FROM signed
WHERE author <> ''
GROUP BY site, author
