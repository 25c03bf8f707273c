-- Stored repo rows together with the incoming ones that pass the not-null checks.
SELECT * FROM raw_repos
UNION ALL BY NAME
SELECT *
FROM incoming_repos
WHERE
    repo_id IS NOT NULL AND full_name IS NOT NULL AND stars IS NOT NULL AND snapshot_at IS NOT NULL
