-- The wait before each retry, against the crawler's back-off and the site's Retry-After.
WITH attempts AS (
    SELECT DISTINCT response_id, run_id, kind, attempt, status, epoch_us(fetched_at) AS micros,
           CASE WHEN kind IN ('article_list', 'board_list', 'question_list', 'post_list')
                    THEN feed_id || '/' || page
                WHEN kind IN ('article_json', 'article_html', 'board_detail') THEN item_id
                WHEN kind = 'home' THEN ''
           END AS target
    FROM responses
    WHERE attempt <= CASE kind WHEN 'board_list' THEN 1 WHEN 'board_detail' THEN 3 ELSE 4 END
), retries AS (
    SELECT own.response_id, own.run_id, own.kind, own.attempt, earlier.status,
           earlier.response_id AS previous_id, (own.micros - earlier.micros) / 1e6 AS waited
    FROM attempts own
    LEFT JOIN attempts earlier
        ON earlier.run_id = own.run_id AND earlier.kind = own.kind AND earlier.target = own.target
       AND earlier.attempt = own.attempt - 1 AND earlier.micros <= own.micros
    WHERE own.target IS NOT NULL AND own.attempt >= 2
    QUALIFY row_number() OVER (
        PARTITION BY own.response_id ORDER BY earlier.micros DESC, earlier.response_id DESC) = 1
)
SELECT retries.*,
       TRY_CAST(regexp_extract(
           retry_after, '^[\pZ\t-\r\x1c-\x1f\x85]*([0-9]+(\.[0-9]+)?)[\pZ\t-\r\x1c-\x1f\x85]*$', 1
       ) AS DOUBLE) AS asked,
       0.5 * 2 ** (attempt - 2) AS usual,
       CASE WHEN previous_id IS NULL THEN NULL
            WHEN kind = 'board_detail' THEN 0.25
            WHEN status = 429 AND asked IS NOT NULL THEN asked
            WHEN status = 429 AND retry_after IS NULL THEN 2 * usual
            ELSE usual
       END AS backoff,
       waited < backoff AS too_soon,
       waited < asked AS before_asked
FROM retries
LEFT JOIN (SELECT DISTINCT * FROM retry_headers) headers ON headers.response_id = previous_id
