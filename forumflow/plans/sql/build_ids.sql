-- The build id on the first copy of each run's home page that loaded.
WITH loaded AS (
    SELECT run_id, response_id,
           nullif(regexp_extract(body, '"buildId"\s*:\s*"([^"]+)"', 1), '') AS build_id
    FROM responses
    WHERE kind = 'home' AND attempt <= 4 AND status = 200 AND body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY attempt, response_id) = 1
)
SELECT run_id, response_id, build_id
FROM (SELECT DISTINCT run_id FROM responses WHERE kind = 'home') LEFT JOIN loaded USING (run_id)
