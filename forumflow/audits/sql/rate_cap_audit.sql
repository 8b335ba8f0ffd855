-- Each run's request rate over a sliding second, against its crawler's cap.
WITH loads AS (
    SELECT run_id, status, fetched_at, if(crawler = 'articles', 8, 6) AS rate_cap,
           count(*) OVER (
               PARTITION BY run_id ORDER BY epoch_us(fetched_at)
               RANGE BETWEEN 999999 PRECEDING AND CURRENT ROW) AS requests
    FROM (SELECT DISTINCT * FROM responses) JOIN crawl_runs USING (run_id)
    WHERE crawler IN ('articles', 'social')
)
SELECT run_id, rate_cap, count(*) AS attempts, max(requests) AS peak_load,
       first(fetched_at ORDER BY requests DESC, fetched_at) AS peak_at,
       count(*) FILTER (requests > rate_cap) AS over_cap,
       count(*) FILTER (status = 429) AS throttled
FROM loads
GROUP BY ALL
