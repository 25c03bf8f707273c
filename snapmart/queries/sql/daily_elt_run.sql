WITH latest AS (
    SELECT *, nullif(DATE '2025-03-18' - created_at::DATE, 0) AS age
    FROM repos_after_run
    QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY snapshot_at DESC) = 1
)
SELECT
    repo_id,
    full_name,
    source_topic,
    stars,
    snapshot_at,
    CASE
        WHEN stars >= 10000 THEN 'very-popular'
        WHEN stars >= 1000 THEN 'popular'
        WHEN stars >= 100 THEN 'growing'
        ELSE 'niche'
    END AS popularity_tier,
    (SELECT count(DISTINCT language) FROM languages_after_run l WHERE l.repo_id = latest.repo_id)
        AS language_count,
    sign(age) * ((stars * 200 + abs(age)) // (2 * abs(age))) / 100 AS stars_per_day
FROM latest
WHERE NOT is_archived
