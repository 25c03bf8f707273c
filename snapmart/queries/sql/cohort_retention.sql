WITH sightings AS (
    SELECT DISTINCT repo_id, week_start, min(week_start) OVER (PARTITION BY repo_id) AS cohort_week
    FROM daily_rows
),
grid AS (
    SELECT
        cohort_week,
        count(DISTINCT repo_id) AS cohort_size,
        unnest(generate_series(0, ((SELECT max(week_start) FROM sightings) - cohort_week) // 7))
            AS week_offset
    FROM sightings
    GROUP BY cohort_week
)
SELECT
    g.cohort_week,
    week_offset,
    cohort_size,
    count(repo_id) AS repos_seen,
    count(repo_id) / cohort_size AS retention
FROM grid g
LEFT JOIN sightings s
    ON s.cohort_week = g.cohort_week AND s.week_start - s.cohort_week = 7 * week_offset
GROUP BY g.cohort_week, week_offset, cohort_size
