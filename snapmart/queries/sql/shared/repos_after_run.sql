-- The repo history after each date's latest whole run has replaced that date.
SELECT *, NULL::TIMESTAMP AS loaded_run_at
FROM raw_repos
WHERE snapshot_at::DATE NOT IN (SELECT snapshot_at::DATE FROM extract_repos)
UNION ALL BY NAME
SELECT *, snapshot_at AS loaded_run_at
FROM extract_repos
QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY snapshot_at::DATE)
