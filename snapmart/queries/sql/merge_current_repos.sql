SELECT
    * EXCLUDE (row_id, batch_id),
    batch_id AS last_batch_id,
    CASE
        WHEN repo_id NOT IN (SELECT repo_id FROM raw_repos) THEN 'inserted'
        WHEN batch_id IS NOT NULL THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM repo_versions
QUALIFY
    row_number() OVER (PARTITION BY repo_id ORDER BY snapshot_at DESC, row_id DESC NULLS LAST) = 1
