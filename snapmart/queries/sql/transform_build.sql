-- The build of a history that passes its checks.
SELECT
    'not_null_' || table_name || '_' || column_name AS node,
    'test' AS kind,
    if(passed, 'pass', 'fail') AS status,
    failures AS row_count
FROM source_not_null_checks
WHERE table_name IN ('raw_repos', 'raw_repo_languages')
UNION ALL SELECT 'stg_repos', 'model', 'built', count(*) FROM stg_repos
UNION ALL SELECT 'stg_languages', 'model', 'built', count(*) FROM stg_languages
UNION ALL SELECT 'mart_trending_repos', 'model', 'built', count(*) FROM mart_trending_repos
UNION ALL SELECT 'mart_language_trends', 'model', 'built', count(*) FROM mart_language_trends
