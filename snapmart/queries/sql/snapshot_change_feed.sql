WITH later AS (
    SELECT d.* FROM daily_rows d JOIN run_calendar USING (snapshot_date) WHERE run_number > 1
),
earlier AS (
    SELECT d.* REPLACE (c.snapshot_date AS snapshot_date)
    FROM daily_rows d
    JOIN run_calendar c ON c.prev_run_date = d.snapshot_date
),
compared AS (
    SELECT
        snapshot_date,
        repo_id,
        CASE WHEN e.stars IS NULL THEN 'entered' WHEN l.stars IS NULL THEN 'left' ELSE 'changed' END
            AS change_type,
        CASE WHEN change_type = 'changed' THEN concat_ws(
            ',',
            if(l.full_name IS DISTINCT FROM e.full_name, 'full_name', NULL),
            if(l.stars IS DISTINCT FROM e.stars, 'stars', NULL),
            if(l.forks IS DISTINCT FROM e.forks, 'forks', NULL),
            if(l.open_issues IS DISTINCT FROM e.open_issues, 'open_issues', NULL),
            if(l.is_archived IS DISTINCT FROM e.is_archived, 'is_archived', NULL)
        ) END AS changed_columns,
        e.stars AS old_stars,
        l.stars AS new_stars
    FROM later l
    FULL JOIN earlier e USING (snapshot_date, repo_id)
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
