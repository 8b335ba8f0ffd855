-- How long each run took, and what it requested.
WITH attempts AS (
    SELECT DISTINCT run_id, response_id, fetched_at,
           kind IN ('article_list', 'board_list', 'question_list', 'post_list') AS is_listing,
           kind IN ('article_json', 'article_html', 'board_detail') AS is_detail
    FROM responses
)
SELECT run_id, crawler,
       count(*) FILTER (is_listing) AS listing_attempts,
       count(*) FILTER (is_detail) AS detail_attempts,
       max(fetched_at) AS finished_at,
       max(epoch_us(fetched_at) - epoch_us(started_at)) FILTER (is_listing) / 60e6
           AS listing_minutes,
       max(epoch_us(fetched_at) - epoch_us(started_at)) / 60e6 AS elapsed_minutes
FROM attempts JOIN crawl_runs USING (run_id)
GROUP BY run_id, crawler
