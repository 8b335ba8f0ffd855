-- Each site's failures and throttling per five minutes, once all responses have arrived.
SELECT site, to_timestamp(epoch_us(fetched_at) // 300000000 * 300) AS window_start,
       count(*) AS attempts,
       count(*) FILTER (status IS NULL OR status = 429 OR status BETWEEN 500 AND 599) AS failures,
       count(*) FILTER (status = 429) AS throttled,
       attempts >= 10 AND 4 * failures >= attempts AS alert
FROM (SELECT DISTINCT * FROM responses)
GROUP BY site, window_start
