-- Each post's versions of title and text, with their periods of validity.
WITH marked AS (
    SELECT *, (title IS DISTINCT FROM lag(title) OVER history)
              OR (content IS DISTINCT FROM lag(content) OVER history) AS opens
    FROM (SELECT DISTINCT * FROM post_snapshots WHERE content <> '')
    WINDOW history AS (PARTITION BY site, dataset, post_id ORDER BY crawled_at, snapshot_id)
), numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER history)::INTEGER AS version
    FROM marked
    WINDOW history AS (PARTITION BY site, dataset, post_id ORDER BY crawled_at, snapshot_id)
)
SELECT site, dataset, post_id, version, title, content, min(crawled_at) AS valid_from,
       lead(min(crawled_at)) OVER (PARTITION BY site, dataset, post_id ORDER BY version) AS valid_to,
       count(*) AS sightings
FROM numbered
GROUP BY site, dataset, post_id, version, title, content
