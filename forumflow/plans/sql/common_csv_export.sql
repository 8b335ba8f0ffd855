-- The posts of January 2026 in the five-column layout.
WITH posts AS (
    SELECT * FROM post_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY site, dataset, post_id ORDER BY crawled_at DESC, snapshot_id DESC) = 1
)
SELECT dataset, coalesce(title, '') AS title, coalesce(author, '') AS author,
       post_date::VARCHAR AS date, coalesce(url, '') AS url, coalesce(content, '') AS content
FROM posts
WHERE post_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
