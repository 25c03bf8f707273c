-- The latest row of every language that a repo ever had.
SELECT *
FROM language_rows
QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY repo_id, language)
