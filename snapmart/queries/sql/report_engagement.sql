SELECT repo_name, stars, forks, fork_to_star_ratio, primary_language, popularity_tier
FROM mart_trending_repos
WHERE stars > 500
