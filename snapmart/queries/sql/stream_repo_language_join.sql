SELECT
    r.repo_id,
    r.snapshot_at AS repo_snapshot_at,
    l.language,
    l.snapshot_at AS language_snapshot_at,
    r.stars,
    r.source_topic,
    l.pct
FROM repo_rows r
JOIN language_rows l
    ON l.repo_id = r.repo_id
    AND l.snapshot_at BETWEEN r.snapshot_at AND r.snapshot_at + INTERVAL 60 MINUTE
