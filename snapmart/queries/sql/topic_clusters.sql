WITH RECURSIVE reach(tag, member) AS (
    SELECT DISTINCT tag, tag FROM current_tags
    UNION
    SELECT r.tag, p.other
    FROM reach r
    JOIN tag_pairs p ON p.tag = r.member
    WHERE shared_repos >= 3 AND 5 * shared_repos >= either
)
SELECT tag, min(member) AS cluster_tag, count(*) AS cluster_size FROM reach GROUP BY tag
