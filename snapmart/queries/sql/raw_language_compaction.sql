SELECT *, count(*) OVER same_day AS rows_merged
FROM (SELECT *, snapshot_at::DATE AS snapshot_date FROM raw_repo_languages)
WINDOW same_day AS (PARTITION BY repo_id, language, snapshot_date)
QUALIFY row_number() OVER (same_day ORDER BY snapshot_at DESC) = 1
