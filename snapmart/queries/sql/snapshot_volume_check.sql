WITH days AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
        AS snapshot_date
    FROM run_calendar
),
compared AS (
    SELECT
        snapshot_date,
        coalesce(repos, 0) AS repo_count,
        (
            SELECT avg(repos)
            FROM (
                SELECT repos
                FROM run_calendar earlier
                WHERE earlier.snapshot_date < days.snapshot_date
                ORDER BY earlier.snapshot_date DESC
                LIMIT 7
            )
        ) AS baseline
    FROM days
    LEFT JOIN run_calendar USING (snapshot_date)
)
SELECT
    *,
    CASE WHEN repo_count = 0 THEN 'missing' WHEN repo_count < baseline / 2 THEN 'low' ELSE 'ok' END
        AS status
FROM compared
