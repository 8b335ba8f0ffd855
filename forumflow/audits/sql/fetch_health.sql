-- Attempts by class of status per site, kind and UTC day.
SELECT site, kind, (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date,
       count(*) AS attempts,
       count(*) FILTER (status = 200) AS succeeded,
       count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status IN (401, 403, 404)) AS refused,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (status IS NULL) AS transport_errors,
       count(*) FILTER (
           status NOT IN (200, 401, 403, 404, 429) AND status NOT BETWEEN 500 AND 599
       ) AS other_statuses,
       count(*) FILTER (attempt > 1) AS retries,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM responses)
GROUP BY ALL
