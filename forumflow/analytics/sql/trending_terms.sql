-- The twenty words of each week whose use rose most against the week before.
WITH posts AS (
    SELECT * FROM post_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY site, dataset, post_id ORDER BY crawled_at DESC, snapshot_id DESC) = 1
), dated AS (
    SELECT *, date_trunc('week', post_date)::DATE AS week_start FROM posts
), runs AS (
    SELECT *, unnest(regexp_extract_all(concat_ws(' ', title, content), '[\pL\p{Nd}]+')) AS run
    FROM dated
), counts AS (
    -- lower() maps letter by letter; Unicode's two further rules are spelled out.
    SELECT week_start,
           lower(regexp_replace(replace(run, 'İ', 'i' || chr(775)), '(\pL)Σ$', '\1ς')) AS word,
           count(DISTINCT (site, dataset, post_id)) AS posts
    FROM runs
    GROUP BY ALL
), weeks AS (
    SELECT week_start, count(*) AS posts FROM dated GROUP BY ALL
), compared AS (
    SELECT used.*, coalesce(earlier.posts, 0) AS previous_posts,
           (used.posts + 1) * last_week.posts / ((previous_posts + 1) * this_week.posts) AS growth
    FROM counts AS used
    JOIN weeks AS this_week ON this_week.week_start = used.week_start
    JOIN weeks AS last_week ON last_week.week_start = used.week_start - 7
    LEFT JOIN counts AS earlier
        ON earlier.week_start = last_week.week_start AND earlier.word = used.word
    WHERE used.posts >= 5
)
SELECT week_start,
       (row_number() OVER (
           PARTITION BY week_start ORDER BY growth DESC, posts DESC, word))::INTEGER AS place,
       word, posts, previous_posts, growth
FROM compared
QUALIFY place <= 20
