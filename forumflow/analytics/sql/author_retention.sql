-- Monthly cohorts of authors, and how many of them post in later months.
WITH posts AS (
    SELECT * FROM post_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY site, dataset, post_id ORDER BY crawled_at DESC, snapshot_id DESC) = 1
), active AS (
    SELECT DISTINCT site, dataset, regexp_replace(author, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS name,
           date_trunc('month', post_date)::DATE AS post_month
    FROM posts
    WHERE name <> '' AND post_date IS NOT NULL
), members AS (
    SELECT *, min(post_month) OVER (PARTITION BY site, dataset, name) AS cohort FROM active
), sizes AS (
    SELECT dataset, cohort, count(DISTINCT (site, name)) AS cohort_size FROM members GROUP BY ALL
)
SELECT dataset, cohort, date_diff('month', cohort, post_month)::INTEGER AS months_later,
       count(*) AS active_authors, cohort_size, count(*) / cohort_size AS retention
FROM members JOIN sizes USING (dataset, cohort)
GROUP BY dataset, cohort, months_later, cohort_size
