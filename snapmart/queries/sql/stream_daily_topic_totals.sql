SELECT
    snapshot_date,
    source_topic,
    count(*) AS repo_count,
    sum(stars)::BIGINT AS total_stars,
    count(*) FILTER (stars >= 10000) AS very_popular_repos
FROM daily_rows
WHERE NOT is_archived
GROUP BY snapshot_date, source_topic
