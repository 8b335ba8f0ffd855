-- When each post was last seen alive, and the first 404 of its page after that.
WITH evidence AS (
    SELECT site, if(kind = 'board_detail', 'board', 'articles') AS dataset, item_id AS post_id,
           kind, status, fetched_at
    FROM responses
    WHERE kind IN ('article_json', 'article_html', 'board_detail')
), alive AS (
    SELECT site, dataset, post_id,
           greatest(max(crawled_at), max(fetched_at) FILTER (status = 200)) AS last_alive_at
    FROM post_snapshots LEFT JOIN evidence USING (site, dataset, post_id)
    GROUP BY ALL
), verdicts AS (
    SELECT site, dataset, post_id, last_alive_at,
           min(fetched_at) FILTER (
               status = 404 AND kind <> 'article_json' AND fetched_at > last_alive_at) AS deleted_at
    FROM alive LEFT JOIN evidence USING (site, dataset, post_id)
    GROUP BY ALL
)
SELECT *, deleted_at IS NOT NULL AS deleted FROM verdicts
