-- The dates that have repo rows, numbered in order.
SELECT
    snapshot_date,
    count(DISTINCT repo_id) AS repos,
    row_number() OVER (ORDER BY snapshot_date) AS run_number,
    lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_run_date
FROM repo_rows
GROUP BY snapshot_date
