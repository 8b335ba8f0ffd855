SELECT run_id, kind, count(*) AS responses, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
    max(response_id) AS last_response_id
FROM (SELECT DISTINCT ON (response_id) * FROM responses)
GROUP BY run_id, kind
