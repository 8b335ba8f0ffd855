-- Pairs of tags that share at least two posts, and their lift.
WITH posts AS (
    SELECT * FROM post_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY site, dataset, post_id ORDER BY crawled_at DESC, snapshot_id DESC) = 1
), uses AS (
    SELECT DISTINCT site, dataset, post_id,
           lower(regexp_replace(written, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS tag
    FROM (SELECT *, unnest(tags) AS written FROM posts)
    WHERE tag <> ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS tag_posts,
           count(DISTINCT (site, dataset, post_id)) OVER () AS tagged_posts
    FROM uses
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts,
       a.tag_posts AS posts_a, b.tag_posts AS posts_b,
       count(*) * a.tagged_posts / (a.tag_posts * b.tag_posts) AS lift
FROM counted AS a JOIN counted AS b USING (site, dataset, post_id)
WHERE a.tag < b.tag
GROUP BY a.tag, b.tag, a.tag_posts, b.tag_posts, a.tagged_posts
HAVING count(*) >= 2
