-- New posts per site, dataset and day, without gaps and with a seven-day total.
WITH posts AS (
    SELECT * FROM post_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY site, dataset, post_id ORDER BY crawled_at DESC, snapshot_id DESC) = 1
), calendar AS (
    SELECT site, dataset,
           unnest(generate_series(min(post_date), max(post_date), INTERVAL 1 DAY))::DATE AS post_date
    FROM posts
    GROUP BY site, dataset
), series AS (
    SELECT site, dataset, post_date, count(post_id) AS posts,
           coalesce(sum(views), 0)::BIGINT AS views, coalesce(sum(comments), 0)::BIGINT AS comments
    FROM calendar LEFT JOIN posts USING (site, dataset, post_date)
    GROUP BY ALL
)
SELECT *,
       (sum(posts) OVER (
           PARTITION BY site, dataset ORDER BY post_date ROWS 6 PRECEDING))::BIGINT AS posts_7d
FROM series
