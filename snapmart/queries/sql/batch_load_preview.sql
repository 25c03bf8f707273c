WITH stored AS (
    SELECT 'raw_repos' AS table_name, snapshot_at::DATE AS snapshot_date, repo_id FROM raw_repos
    UNION ALL
    SELECT 'raw_repo_languages', snapshot_at::DATE, repo_id FROM raw_repo_languages
),
waiting AS (
    SELECT 'raw_repos' AS table_name, snapshot_at::DATE AS snapshot_date, repo_id, batch_id
    FROM incoming_repos
    UNION ALL
    SELECT 'raw_repo_languages', snapshot_at::DATE, repo_id, batch_id FROM incoming_languages
),
before AS (
    SELECT table_name, snapshot_date, count(*) AS row_count, list_distinct(list(repo_id)) AS repos
    FROM stored
    GROUP BY table_name, snapshot_date
),
after AS (
    SELECT
        table_name,
        snapshot_date,
        batch_id,
        count(*) AS row_count,
        list_distinct(list(repo_id)) AS repos
    FROM waiting
    WHERE snapshot_date IS NOT NULL
    GROUP BY table_name, snapshot_date, batch_id
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY table_name, snapshot_date)
)
SELECT
    table_name,
    snapshot_date,
    batch_id,
    coalesce(before.row_count, 0) AS rows_before,
    after.row_count AS rows_after,
    len(list_intersect(coalesce(before.repos, []), after.repos)) AS repos_kept,
    len(after.repos) - repos_kept AS repos_added,
    coalesce(len(before.repos), 0) - repos_kept AS repos_lost
FROM after
LEFT JOIN before USING (table_name, snapshot_date)
