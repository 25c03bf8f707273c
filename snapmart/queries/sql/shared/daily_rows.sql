-- Each repo's last row of each date.
SELECT *, date_trunc('week', snapshot_date)::DATE AS week_start
FROM repo_rows
QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY repo_id, snapshot_date)
