WITH numbered AS (
    SELECT *, run_number - dense_rank() OVER (PARTITION BY repo_id ORDER BY run_number) AS streak
    FROM repo_rows
    JOIN run_calendar USING (snapshot_date)
)
SELECT
    repo_id,
    min(snapshot_date) AS start_date,
    max(snapshot_date) AS end_date,
    count(DISTINCT snapshot_date) AS run_dates,
    max(stars) AS peak_stars,
    max(run_number) = (SELECT count(*) FROM run_calendar) AS ongoing
FROM numbered
GROUP BY repo_id, streak
