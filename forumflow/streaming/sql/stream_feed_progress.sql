-- Up to which page each run's feeds are complete, once all responses have arrived.
WITH listed AS (
    SELECT run_id, feed_id, first_page, page,
           coalesce(bool_or(status = 200 AND body IS NOT NULL), false) AS done
    FROM responses JOIN feeds USING (feed_id)
    WHERE kind IN ('article_list', 'board_list', 'question_list', 'post_list')
      AND page >= first_page
    GROUP BY ALL
), counted AS (
    SELECT *, count(*) FILTER (done) OVER (PARTITION BY run_id, feed_id ORDER BY page) AS done_so_far
    FROM listed
)
SELECT run_id, feed_id, count(*) FILTER (done) AS pages_done,
       max(page) FILTER (done) AS highest_page,
       coalesce(max(page) FILTER (done_so_far = page - first_page + 1), first_page - 1) AS last_page
FROM counted
GROUP BY run_id, feed_id, first_page
