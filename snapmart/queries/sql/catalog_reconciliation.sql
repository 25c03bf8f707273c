SELECT
    repo_id,
    full_name,
    catalog_name,
    stars,
    snapshot_at AS last_seen_at,
    CASE WHEN id IS NULL THEN 'gone' WHEN archived THEN 'archived' ELSE 'renamed' END AS finding
FROM current_repos
LEFT JOIN (SELECT DISTINCT id, full_name AS catalog_name, archived FROM repo_catalog)
    ON id = repo_id
WHERE archived OR catalog_name IS DISTINCT FROM full_name
