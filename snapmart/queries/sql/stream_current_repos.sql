SELECT
    repo_id, full_name, source_topic, stars, forks, snapshot_at, popularity_tier,
    (SELECT min(r.snapshot_at) FROM raw_repos r WHERE r.repo_id = c.repo_id) AS first_seen_at
FROM current_repos c
