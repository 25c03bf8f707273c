SELECT
    repo_id,
    max(snapshot_at) AS snapshot_at,
    count(*) FILTER (listed) AS language_count,
    (sum(bytes) FILTER (listed))::BIGINT AS total_bytes,
    array_to_string((list(language ORDER BY pct DESC, language) FILTER (listed))[:3], ', ')
        AS top_languages,
    count(DISTINCT language) - language_count AS vanished_count
FROM (
    SELECT *, snapshot_at = max(snapshot_at) OVER (PARTITION BY repo_id) AS listed
    FROM language_rows
)
GROUP BY repo_id
