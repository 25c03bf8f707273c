-- The language history after each date's latest run with language rows has replaced that date.
SELECT *, NULL::TIMESTAMP AS loaded_run_at
FROM raw_repo_languages
WHERE snapshot_at::DATE NOT IN (SELECT snapshot_at::DATE FROM extract_languages)
UNION ALL BY NAME
SELECT *, snapshot_at AS loaded_run_at
FROM extract_languages
QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY snapshot_at::DATE)
