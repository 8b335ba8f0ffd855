-- For sightings that all arrive in one batch.
SELECT site, dataset, post_id, snapshot_id, title, crawled_at
FROM post_snapshots
QUALIFY row_number() OVER (PARTITION BY site, dataset, post_id ORDER BY crawled_at, snapshot_id) = 1
