WITH RECURSIVE links AS (
    SELECT tag, other FROM tag_pairs WHERE shared_repos >= 3
),
levels(hops, frontier, seen) AS (
    SELECT DISTINCT 0::BIGINT, [tag], [tag] FROM current_tags WHERE tag = 'data-engineering'
    UNION ALL
    SELECT hops + 1, list(DISTINCT other), list_concat(any_value(seen), list(DISTINCT other))
    FROM levels
    JOIN links ON list_contains(frontier, tag) AND NOT list_contains(seen, other)
    GROUP BY hops
),
reached AS (
    SELECT unnest(frontier) AS tag, hops FROM levels
)
SELECT
    tag,
    hops,
    (
        SELECT min(nearer.tag)
        FROM reached nearer
        JOIN links USING (tag)
        WHERE links.other = r.tag AND nearer.hops = r.hops - 1
    ) AS via_tag
FROM reached r
