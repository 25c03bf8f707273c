SELECT *
FROM mart_trending_repos
WHERE source_topic = 'data-engineering'
ORDER BY stars DESC, repo_id
LIMIT 50
