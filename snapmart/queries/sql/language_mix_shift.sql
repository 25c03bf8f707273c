WITH spanned AS (
    SELECT
        *,
        min(snapshot_at) OVER (PARTITION BY repo_id) AS first_at,
        max(snapshot_at) OVER (PARTITION BY repo_id) AS last_at
    FROM language_rows
    QUALIFY first_at < last_at
)
SELECT
    repo_id,
    first_at,
    last_at,
    count(*) FILTER (f.pct IS NULL) AS languages_added,
    count(*) FILTER (l.pct IS NULL) AS languages_dropped,
    sum(abs(coalesce(l.hundredths, 0) - coalesce(f.hundredths, 0))) / 200 AS shift_pct,
    first(language ORDER BY f.pct DESC NULLS LAST, language) AS old_leader,
    first(language ORDER BY l.pct DESC NULLS LAST, language) AS new_leader
FROM (SELECT * FROM spanned WHERE snapshot_at = first_at) f
FULL JOIN (SELECT * FROM spanned WHERE snapshot_at = last_at) l
    USING (repo_id, first_at, last_at, language)
GROUP BY 1, 2, 3
