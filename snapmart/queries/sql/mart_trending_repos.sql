WITH used AS (
    SELECT
        repo_id,
        count(*) AS language_count,
        string_agg(language, ', ' ORDER BY pct DESC, language) AS languages_used
    FROM latest_languages
    GROUP BY repo_id
)
SELECT
    repo_id, repo_name, full_name, owner_login, owner_type, description, primary_language,
    stars, forks, open_issues, watchers, topics, license, html_url, source_topic,
    created_at, last_pushed_at, snapshot_at, repo_age_days, popularity_tier,
    coalesce(language_count, 0) AS language_count,
    languages_used,
    (forks * 20000 + stars) // nullif(2 * stars, 0) / 10000 AS fork_to_star_ratio,
    sign(repo_age_days) * ((stars * 200 + abs(repo_age_days)) // nullif(2 * abs(repo_age_days), 0))
        / 100 AS stars_per_day
FROM stg_repos
LEFT JOIN used USING (repo_id)
