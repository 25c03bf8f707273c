WITH counted AS (
    SELECT
        'raw_repos' AS table_name,
        count(*) AS rows_checked,
        ['repo_id', 'full_name', 'stars', 'snapshot_at'] AS checked,
        [count(repo_id), count(full_name), count(stars), count(snapshot_at)] AS filled
    FROM raw_repos
    UNION ALL
    SELECT
        'incoming_repos',
        count(*),
        ['repo_id', 'full_name', 'stars', 'snapshot_at'],
        [count(repo_id), count(full_name), count(stars), count(snapshot_at)]
    FROM incoming_repos
    UNION ALL
    SELECT
        'raw_repo_languages',
        count(*),
        ['repo_id', 'language', 'pct'],
        [count(repo_id), count(language), count(pct)]
    FROM raw_repo_languages
    UNION ALL
    SELECT
        'incoming_languages',
        count(*),
        ['repo_id', 'language', 'pct'],
        [count(repo_id), count(language), count(pct)]
    FROM incoming_languages
)
SELECT
    table_name,
    unnest(checked) AS column_name,
    rows_checked,
    rows_checked - unnest(filled) AS failures,
    rows_checked = unnest(filled) AS passed
FROM counted
