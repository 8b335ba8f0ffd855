-- Each post's latest snapshot with its latest text, once all sightings have arrived.
SELECT * EXCLUDE (snapshot_id) REPLACE (
           first_value(nullif(content, '') IGNORE NULLS) OVER newest_first AS content),
       snapshot_id
FROM post_snapshots
WINDOW newest_first AS (
    PARTITION BY site, dataset, post_id ORDER BY crawled_at DESC, snapshot_id DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER newest_first = 1
