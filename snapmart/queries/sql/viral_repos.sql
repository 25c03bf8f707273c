SELECT
    snapshot_date,
    row_number() OVER (PARTITION BY snapshot_date ORDER BY delta_per_day DESC, repo_id)
        AS viral_rank,
    repo_id,
    full_name,
    stars,
    star_delta,
    delta_per_day
FROM daily_gains
WHERE delta_per_day > 0
QUALIFY viral_rank <= 10
