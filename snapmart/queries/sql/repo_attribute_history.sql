WITH marked AS (
    SELECT
        *,
        (full_name, primary_language, license, is_archived)
            IS DISTINCT FROM lag((full_name, primary_language, license, is_archived))
            OVER (PARTITION BY repo_id ORDER BY snapshot_at) AS starts
    FROM repo_rows
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY repo_id ORDER BY snapshot_at) AS version
    FROM marked
)
SELECT
    repo_id, version, full_name, primary_language, license, is_archived,
    min(snapshot_at) AS valid_from,
    lead(min(snapshot_at)) OVER (PARTITION BY repo_id ORDER BY version) AS valid_to,
    count(*) AS snapshot_count
FROM numbered
GROUP BY repo_id, version, full_name, primary_language, license, is_archived
