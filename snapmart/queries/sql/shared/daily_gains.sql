-- Daily rows with the change since the repo's previous one.
SELECT
    *,
    lag(snapshot_date) OVER timeline AS prev_date,
    lag(popularity_tier) OVER timeline AS prev_tier,
    stars - lag(stars) OVER timeline AS star_delta,
    star_delta / (snapshot_date - prev_date) AS delta_per_day
FROM daily_rows
WINDOW timeline AS (PARTITION BY repo_id ORDER BY snapshot_date)
