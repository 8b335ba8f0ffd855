-- The ten most viewed posts of every site, dataset and month.
WITH posts AS (
    SELECT * FROM post_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY site, dataset, post_id ORDER BY crawled_at DESC, snapshot_id DESC) = 1
), dated AS (
    SELECT *, date_trunc('month', post_date)::DATE AS post_month
    FROM posts
    WHERE post_date IS NOT NULL AND views IS NOT NULL
)
SELECT site, dataset, post_month,
       (row_number() OVER (
           rivals ORDER BY views DESC, coalesce(likes, 0) DESC, post_id))::INTEGER AS place,
       post_id, title, views, views / nullif(sum(views) OVER rivals, 0) AS view_share
FROM dated
WINDOW rivals AS (PARTITION BY site, dataset, post_month)
QUALIFY place <= 10
