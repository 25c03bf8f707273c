SELECT
    repo_id,
    snapshot_at,
    full_name,
    stars,
    lag(snapshot_at) OVER timeline AS prev_snapshot_at,
    stars - lag(stars) OVER timeline AS star_delta
FROM repo_rows
WINDOW timeline AS (PARTITION BY repo_id ORDER BY snapshot_at)
QUALIFY snapshot_at <= prev_snapshot_at + INTERVAL 72 HOUR
    AND star_delta >= 100
    AND 10 * star_delta >= stars - star_delta
