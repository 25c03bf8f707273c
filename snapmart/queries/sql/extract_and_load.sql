SELECT
    table_name,
    snapshot_at::DATE AS snapshot_date,
    count(*) AS row_count,
    count(DISTINCT repo_id) AS repo_count,
    sum(amount)::BIGINT AS amount,
    max(loaded_run_at) AS loaded_run_at
FROM (
    SELECT 'raw_repos' AS table_name, repo_id, snapshot_at, stars AS amount, loaded_run_at
    FROM repos_after_run
    UNION ALL
    SELECT 'raw_repo_languages', repo_id, snapshot_at, bytes, loaded_run_at
    FROM languages_after_run
)
GROUP BY ALL
