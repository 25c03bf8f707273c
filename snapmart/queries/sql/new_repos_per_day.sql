WITH sightings AS (
    SELECT snapshot_date, min(snapshot_date) OVER (PARTITION BY repo_id) AS first_date
    FROM daily_rows
),
days AS (
    SELECT
        snapshot_date,
        count(*) AS repos_seen,
        count(*) FILTER (snapshot_date = first_date) AS new_repos
    FROM sightings
    GROUP BY snapshot_date
)
SELECT *, (sum(new_repos) OVER (ORDER BY snapshot_date))::BIGINT AS total_repos FROM days
