-- Each post's latest snapshot, with when it was first seen and how often.
SELECT * EXCLUDE (snapshot_id), snapshot_id,
       min(crawled_at) OVER post AS first_seen,
       count(DISTINCT snapshot_id) OVER post AS sightings
FROM post_snapshots
WINDOW post AS (PARTITION BY site, dataset, post_id)
QUALIFY row_number() OVER (post ORDER BY crawled_at DESC, snapshot_id DESC) = 1
