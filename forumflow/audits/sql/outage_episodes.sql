-- Stretches of at least three consecutive failing responses of a site.
WITH marked AS (
    SELECT DISTINCT site, response_id, url, fetched_at,
           status IS NULL OR status = 429 OR status BETWEEN 500 AND 599 AS failed
    FROM responses
), numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER timeline AS episode,
           lead(fetched_at) OVER timeline AS next_at
    FROM marked
    WINDOW timeline AS (PARTITION BY site ORDER BY fetched_at, response_id)
)
SELECT site, first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
       min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
       count(*) AS failures, count(DISTINCT url) AS urls,
       last(next_at ORDER BY fetched_at, response_id) AS recovered_at
FROM numbered
WHERE failed
GROUP BY site, episode
HAVING count(*) >= 3
