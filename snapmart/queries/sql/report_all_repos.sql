SELECT
    repo_name, owner_login, owner_type, primary_language, stars, forks, open_issues,
    fork_to_star_ratio, stars_per_day, languages_used, language_count, popularity_tier,
    source_topic, repo_age_days, html_url, description
FROM mart_trending_repos
ORDER BY stars DESC, repo_id
