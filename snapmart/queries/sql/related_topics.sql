SELECT
    tag,
    row_number() OVER (PARTITION BY tag ORDER BY shared_repos / either DESC, other) AS related_rank,
    other AS related_tag,
    shared_repos,
    shared_repos / either AS jaccard
FROM tag_pairs
WHERE shared_repos >= 3
QUALIFY related_rank <= 5
