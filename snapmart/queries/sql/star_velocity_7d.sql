WITH days AS (
    SELECT
        repo_id,
        unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
            AS snapshot_date
    FROM daily_rows
    GROUP BY repo_id
),
filled AS (
    SELECT d.repo_id, d.snapshot_date, d.snapshot_date = r.snapshot_date AS observed, r.stars
    FROM days d
    ASOF JOIN daily_rows r ON d.repo_id = r.repo_id AND d.snapshot_date >= r.snapshot_date
)
SELECT f.*, f.stars - earlier.stars AS gain_7d
FROM filled f
LEFT JOIN filled earlier
    ON earlier.repo_id = f.repo_id AND earlier.snapshot_date = f.snapshot_date - 7
