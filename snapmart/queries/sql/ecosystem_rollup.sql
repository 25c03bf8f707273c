SELECT
    grouping(source_topic, primary_language, popularity_tier) AS rolled_up,
    source_topic,
    primary_language,
    popularity_tier,
    count(*) AS repo_count,
    count(DISTINCT owner_login) AS unique_owners,
    sum(stars)::BIGINT AS total_stars
FROM current_repos
GROUP BY CUBE (source_topic, primary_language, popularity_tier)
HAVING count(*) > 0
