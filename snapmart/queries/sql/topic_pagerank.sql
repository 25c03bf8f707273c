WITH RECURSIVE nodes AS (
    SELECT tag, count(other) AS degree, sum(shared_repos) AS strength, count(*) OVER () AS n
    FROM (SELECT DISTINCT tag FROM current_tags)
    LEFT JOIN tag_pairs USING (tag)
    GROUP BY tag
),
passes(done, tag, score) AS (
    SELECT 0, tag, 1 / n FROM nodes
    UNION ALL
    SELECT
        done + 1,
        receiver,
        0.15 / n + 0.85 * (sum(score * along) + sum(sum(score * evenly)) OVER () / n)
    FROM passes
    JOIN (
        SELECT tag, other AS receiver, shared_repos / strength AS along, 0 AS evenly, n
        FROM tag_pairs
        JOIN nodes USING (tag)
        UNION ALL
        SELECT tag, tag, 0, if(degree = 0, 1, 0), n FROM nodes
    ) USING (tag)
    WHERE done < 20
    GROUP BY done, receiver, n
)
SELECT tag, degree, score FROM passes JOIN nodes USING (tag) WHERE done = 20
