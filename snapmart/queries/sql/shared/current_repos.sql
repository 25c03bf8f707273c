-- Each repo's latest row, unless that is archived.
SELECT *
FROM repo_rows
QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY repo_id) AND NOT is_archived
