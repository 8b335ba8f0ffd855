-- Questions without an answer a week or more after they were asked.
WITH posts AS (
    SELECT * FROM post_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY site, dataset, post_id ORDER BY crawled_at DESC, snapshot_id DESC) = 1
)
SELECT site, post_id, title, post_date,
       ((crawled_at AT TIME ZONE 'UTC')::DATE - post_date)::INTEGER AS days_open, views,
       row_number() OVER (
           PARTITION BY site ORDER BY views DESC NULLS LAST, post_date, post_id) AS priority
FROM posts
WHERE dataset = 'questions' AND comments = 0 AND days_open >= 7
