SELECT
    repo_name, owner_login, primary_language, stars, forks, stars_per_day, popularity_tier, html_url
FROM mart_trending_repos
ORDER BY stars DESC, repo_id
LIMIT 10
