WITH RECURSIVE holders AS (
    SELECT DISTINCT repo_id, full_name FROM raw_repos
),
reach(repo_id, member) AS (
    SELECT DISTINCT repo_id, repo_id FROM holders
    UNION
    SELECT r.repo_id, b.repo_id
    FROM reach r
    JOIN holders a ON a.repo_id = r.member
    JOIN holders b ON b.full_name = a.full_name
)
SELECT *
FROM (SELECT repo_id, min(member) AS lineage_id, count(*) AS lineage_size FROM reach GROUP BY 1)
JOIN (
    SELECT
        repo_id,
        count(DISTINCT full_name) AS name_count,
        arg_max(full_name, snapshot_at) AS latest_name
    FROM raw_repos
    GROUP BY repo_id
) USING (repo_id)
