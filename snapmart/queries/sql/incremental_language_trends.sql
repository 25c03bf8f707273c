-- A full rebuild after every batch.
WITH repos AS (
    SELECT b.batch_id, repo_id, stars, is_archived
    FROM batch_ids b
    JOIN repo_versions v ON v.batch_id IS NULL OR v.batch_id <= b.batch_id
    QUALIFY row_number() OVER (
        PARTITION BY b.batch_id, repo_id ORDER BY snapshot_at DESC, row_id DESC NULLS LAST
    ) = 1
),
shares AS (
    SELECT b.batch_id, repo_id, language, bytes, round(pct * 100)::BIGINT AS hundredths
    FROM batch_ids b
    JOIN (SELECT * FROM raw_repo_languages UNION ALL BY NAME SELECT * FROM incoming_languages) v
        ON v.batch_id IS NULL OR v.batch_id <= b.batch_id
    WHERE language IS NOT NULL AND pct IS NOT NULL AND snapshot_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY b.batch_id, repo_id, language ORDER BY snapshot_at DESC, row_id DESC NULLS LAST
    ) = 1
)
SELECT
    batch_id,
    language,
    count(*) AS repo_count,
    sum(bytes)::BIGINT AS total_bytes,
    sum(stars)::BIGINT AS total_stars_in_repos,
    (2 * sum(hundredths) + count(*)) // (2 * count(*)) / 100 AS avg_language_pct
FROM shares
JOIN repos USING (batch_id, repo_id)
WHERE NOT is_archived
GROUP BY batch_id, language
HAVING count(*) >= 3
