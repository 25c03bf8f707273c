SELECT
    * EXCLUDE (snapshot_date, popularity_tier, tags)
        RENAME (name AS repo_name, pushed_at AS last_pushed_at),
    DATE '2025-03-16' - created_at::DATE AS repo_age_days,
    popularity_tier
FROM current_repos
