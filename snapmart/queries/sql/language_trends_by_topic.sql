SELECT
    source_topic,
    language,
    count(*) AS repo_count,
    count(*) / any_value(topic_repos) AS repo_share,
    (2 * sum(hundredths * stars) + sum(stars)) // nullif(2 * sum(stars), 0) / 100
        AS star_weighted_pct,
    row_number() OVER (PARTITION BY source_topic ORDER BY count(*) DESC, language) AS rank_in_topic
FROM (SELECT *, count(*) OVER (PARTITION BY source_topic) AS topic_repos FROM current_repos)
JOIN latest_languages USING (repo_id)
GROUP BY source_topic, language
HAVING count(*) >= 3
