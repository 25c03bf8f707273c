SELECT *, snapshot_at::DATE AS snapshot_date
FROM raw_repo_languages r
WHERE NOT EXISTS (
    SELECT 1 FROM incoming_languages i WHERE i.snapshot_at::DATE = r.snapshot_at::DATE
)
UNION ALL BY NAME
SELECT * EXCLUDE (row_id, batch_id), snapshot_at::DATE AS snapshot_date
FROM incoming_languages
WHERE snapshot_at IS NOT NULL
QUALIFY batch_id = max(batch_id) OVER (PARTITION BY snapshot_at::DATE)
