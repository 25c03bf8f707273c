WITH repo_days AS (
    SELECT
        snapshot_at::DATE AS snapshot_date,
        count(*) AS repo_rows,
        count(DISTINCT repo_id) AS repos,
        count(DISTINCT repo_id) FILTER (NOT EXISTS (
            SELECT 1
            FROM language_rows l
            WHERE l.repo_id = r.repo_id AND l.snapshot_date = r.snapshot_at::DATE
        )) AS bare
    FROM raw_repos r
    GROUP BY 1
),
language_days AS (
    SELECT
        snapshot_at::DATE AS snapshot_date,
        count(*) AS language_rows,
        count(DISTINCT (repo_id, language)) AS pairs,
        count(DISTINCT repo_id) FILTER (repo_id NOT IN (SELECT repo_id FROM raw_repos)) AS orphans
    FROM raw_repo_languages
    GROUP BY 1
),
broken AS (
    SELECT snapshot_date AS broken_on
    FROM language_rows
    GROUP BY snapshot_date, repo_id, snapshot_at
    HAVING sum(hundredths) <> 0 AND sum(hundredths) NOT BETWEEN 9950 AND 10050
)
SELECT
    snapshot_date,
    coalesce(repo_rows, 0) AS repo_rows,
    coalesce(language_rows, 0) AS language_rows,
    coalesce(repo_rows - repos, 0) AS extra_repo_rows,
    coalesce(language_rows - pairs, 0) AS extra_language_rows,
    coalesce(orphans, 0) AS orphan_repos,
    coalesce(bare, 0) AS repos_without_languages,
    (SELECT count(*) FROM broken WHERE broken_on = snapshot_date) AS bad_breakdowns
FROM repo_days
FULL JOIN language_days USING (snapshot_date)
