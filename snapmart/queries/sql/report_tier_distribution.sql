SELECT
    popularity_tier,
    count(*) AS repo_count,
    sum(stars)::BIGINT AS total_stars,
    avg(stars) AS avg_stars
FROM current_repos
GROUP BY popularity_tier
ORDER BY total_stars DESC, popularity_tier
