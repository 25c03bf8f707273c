SELECT *, snapshot_at::DATE AS snapshot_date, count(*) OVER same_day AS rows_merged
FROM raw_repos
WINDOW same_day AS (PARTITION BY repo_id, snapshot_at::DATE)
QUALIFY row_number() OVER (same_day ORDER BY snapshot_at DESC) = 1
