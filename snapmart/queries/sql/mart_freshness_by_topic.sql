SELECT
    source_topic,
    count(*) AS repo_count,
    count(*) FILTER (snapshot_date = DATE '2025-03-16') AS seen_today,
    median(DATE '2025-03-16' - snapshot_date) AS median_days_unseen,
    max(DATE '2025-03-16' - snapshot_date) AS max_days_unseen,
    median(DATE '2025-03-16' - pushed_at::DATE) AS median_days_since_push
FROM current_repos
GROUP BY source_topic
