WITH gains AS (
    SELECT
        repo_id,
        week_start,
        star_delta,
        (
            SELECT max(l.snapshot_at)
            FROM language_rows l
            WHERE l.repo_id = g.repo_id AND l.snapshot_date <= g.snapshot_date
        ) AS snapshot_at
    FROM daily_gains g
    WHERE star_delta IS NOT NULL
)
SELECT
    week_start,
    language,
    count(DISTINCT repo_id) AS repo_count,
    sum(star_delta * hundredths) / 10000 AS attributed_stars,
    row_number() OVER (PARTITION BY week_start ORDER BY sum(star_delta * hundredths) DESC, language)
        AS traction_rank
FROM gains
JOIN language_rows USING (repo_id, snapshot_at)
GROUP BY week_start, language
