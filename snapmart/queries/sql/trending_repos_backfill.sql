WITH days AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
        AS as_of
    FROM run_calendar
),
standing AS (
    SELECT *, nullif(as_of - created_at::DATE, 0) AS age
    FROM days
    JOIN repo_rows ON snapshot_date <= as_of
    WHERE isodow(as_of) = 7
    QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY as_of, repo_id)
)
SELECT
    as_of, repo_id, full_name, stars, popularity_tier,
    (
        SELECT count(DISTINCT language)
        FROM language_rows l
        WHERE l.repo_id = s.repo_id AND l.snapshot_date <= s.as_of
    ) AS language_count,
    sign(age) * ((stars * 200 + abs(age)) // (2 * abs(age))) / 100 AS stars_per_day
FROM standing s
WHERE NOT is_archived
