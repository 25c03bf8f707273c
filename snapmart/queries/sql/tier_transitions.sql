SELECT
    week_start,
    prev_tier AS from_tier,
    popularity_tier AS to_tier,
    count(*) AS moves,
    count(DISTINCT repo_id) AS repo_count
FROM daily_gains
WHERE prev_tier <> popularity_tier
GROUP BY ALL
