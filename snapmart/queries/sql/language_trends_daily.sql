-- A full rebuild for every run date.
WITH repos AS (
    SELECT c.snapshot_date, repo_id, stars, is_archived
    FROM run_calendar c
    JOIN repo_rows r ON r.snapshot_date <= c.snapshot_date
    QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY c.snapshot_date, repo_id)
),
sizes AS (
    SELECT c.snapshot_date, repo_id, language, arg_max_null(bytes, snapshot_at) AS bytes
    FROM run_calendar c
    JOIN language_rows l ON l.snapshot_date <= c.snapshot_date
    GROUP BY c.snapshot_date, repo_id, language
)
SELECT
    snapshot_date,
    language,
    count(*) AS repo_count,
    sum(bytes)::BIGINT AS total_bytes,
    sum(stars)::BIGINT AS total_stars_in_repos,
    row_number() OVER (PARTITION BY snapshot_date ORDER BY count(*) DESC, language) AS rank_by_repos
FROM sizes
JOIN repos USING (snapshot_date, repo_id)
WHERE NOT is_archived
GROUP BY snapshot_date, language
HAVING count(*) >= 3
