WITH weekly AS (
    SELECT
        week_start,
        tag,
        count(DISTINCT repo_id) AS repo_count,
        sum(star_delta)::BIGINT AS stars_gained
    FROM (SELECT *, unnest(tags) AS tag FROM daily_gains WHERE star_delta IS NOT NULL)
    GROUP BY week_start, tag
)
SELECT
    w.*,
    p.stars_gained AS prev_stars_gained,
    row_number() OVER (PARTITION BY w.week_start ORDER BY w.stars_gained DESC, w.tag)
        AS traction_rank
FROM weekly w
LEFT JOIN weekly p ON p.tag = w.tag AND p.week_start = w.week_start - 7
