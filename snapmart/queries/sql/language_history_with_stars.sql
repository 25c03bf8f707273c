SELECT
    l.repo_id, l.language, l.snapshot_at, l.pct,
    r.snapshot_at AS repo_snapshot_at, r.stars, r.source_topic, r.is_archived
FROM language_rows l
ASOF LEFT JOIN repo_rows r ON l.repo_id = r.repo_id AND l.snapshot_at >= r.snapshot_at
