-- What each post's counters gained between successive crawls.
WITH crawls AS (
    SELECT * FROM post_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY site, dataset, post_id, crawled_at ORDER BY snapshot_id DESC) = 1
), steps AS (
    SELECT site, dataset, post_id, crawled_at,
           lag(crawled_at) OVER history AS previous_at,
           views - lag(views) OVER history AS views_gained,
           likes - lag(likes) OVER history AS likes_gained,
           comments - lag(comments) OVER history AS comments_gained
    FROM crawls
    WINDOW history AS (PARTITION BY site, dataset, post_id ORDER BY crawled_at)
)
SELECT *,
       views_gained / ((epoch_us(crawled_at) - epoch_us(previous_at)) / 86400e6) AS views_per_day,
       coalesce(views_gained < 0 OR likes_gained < 0 OR comments_gained < 0, false) AS fell
FROM steps
WHERE previous_at IS NOT NULL
