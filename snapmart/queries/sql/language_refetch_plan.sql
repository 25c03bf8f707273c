WITH due AS (
    SELECT
        repo_id,
        full_name,
        stars,
        greatest(stored_at, answered_at) AS last_fetched_at,
        CASE
            WHEN last_fetched_at IS NULL THEN 'never_fetched'
            WHEN pushed_at IS NULL THEN 'push_unknown'
            WHEN pushed_at > last_fetched_at THEN 'pushed_since'
        END AS reason
    FROM current_repos
    LEFT JOIN (
        SELECT repo_id, max(snapshot_at) AS stored_at FROM raw_repo_languages GROUP BY repo_id
    ) USING (repo_id)
    LEFT JOIN (
        SELECT full_name, max(run_at) AS answered_at
        FROM language_tries
        WHERE sizes IS NOT NULL
        GROUP BY full_name
    ) USING (full_name)
)
SELECT
    *,
    row_number() OVER (ORDER BY stars DESC, repo_id) AS priority,
    (priority - 1) // 5000 + 1 AS fetch_hour
FROM due
WHERE reason IS NOT NULL
