WITH figures AS (
    SELECT
        language,
        count(*) AS repo_count,
        (2 * sum(hundredths) + count(*)) // (2 * count(*)) / 100 AS avg_language_pct,
        sum(bytes)::BIGINT AS total_bytes,
        (2 * sum(hundredths * stars) + sum(stars)) // nullif(2 * sum(stars), 0) / 100
            AS star_weighted_pct,
        sum(stars)::BIGINT AS total_stars_in_repos,
        ((2 * sum(stars) + count(*)) // (2 * count(*)))::DOUBLE AS avg_stars_per_repo,
        count(*) FILTER (stars >= 10000) AS top_repos_count
    FROM latest_languages
    JOIN current_repos USING (repo_id)
    GROUP BY language
    HAVING count(*) >= 3
)
SELECT
    *,
    row_number() OVER (ORDER BY repo_count DESC, language) AS rank_by_repos,
    row_number() OVER (ORDER BY avg_language_pct DESC, language) AS rank_by_avg_pct
FROM figures
