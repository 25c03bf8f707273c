WITH used AS (
    SELECT repo_id, language, count(*) OVER (PARTITION BY language) AS repos
    FROM latest_languages
    JOIN current_repos USING (repo_id)
)
SELECT
    a.language AS language_a,
    b.language AS language_b,
    count(*) AS repo_count,
    a.repos AS repos_a,
    b.repos AS repos_b,
    count(*) * (SELECT count(DISTINCT repo_id) FROM used) / (a.repos * b.repos) AS lift
FROM used a
JOIN used b ON a.repo_id = b.repo_id AND a.language < b.language
GROUP BY a.language, b.language, a.repos, b.repos
HAVING count(*) >= 3
