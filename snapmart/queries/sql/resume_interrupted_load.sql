WITH deliveries AS (
    SELECT
        of_repos,
        batch_id,
        count(*) AS loaded,
        lag(count(*)) OVER (PARTITION BY of_repos, dated ORDER BY batch_id NULLS FIRST) AS removed
    FROM (
        SELECT true AS of_repos, NULL::BIGINT AS batch_id, snapshot_at::DATE AS dated FROM raw_repos
        UNION ALL SELECT true, batch_id, snapshot_at::DATE FROM incoming_repos
        UNION ALL SELECT false, NULL, snapshot_at::DATE FROM raw_repo_languages
        UNION ALL SELECT false, batch_id, snapshot_at::DATE FROM incoming_languages
    )
    WHERE dated IS NOT NULL
    GROUP BY of_repos, batch_id, dated
)
SELECT
    batch_id,
    coalesce(sum(loaded) FILTER (of_repos), 0)::BIGINT AS repos_loaded,
    coalesce(sum(loaded) FILTER (NOT of_repos), 0)::BIGINT AS languages_loaded,
    coalesce(sum(removed) FILTER (of_repos), 0)::BIGINT AS repos_removed,
    coalesce(sum(removed) FILTER (NOT of_repos), 0)::BIGINT AS languages_removed
FROM batch_ids
LEFT JOIN deliveries USING (batch_id)
GROUP BY batch_id
