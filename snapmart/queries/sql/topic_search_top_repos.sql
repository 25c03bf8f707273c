WITH matches AS (
    SELECT DISTINCT
        id AS repo_id,
        full_name,
        owner.login AS owner_login,
        c.license.spdx_id AS license,
        stargazers_count AS stars,
        trim(topic, ' ') AS source_topic,
        topic_pos
    FROM tracked_topics
    JOIN repo_catalog c ON list_contains(topics, trim(topic, ' '))
    WHERE stargazers_count >= 100
),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY topic_pos ORDER BY stars DESC, repo_id) AS topic_rank
    FROM matches
    QUALIFY topic_rank <= 50
)
SELECT * FROM kept QUALIFY topic_pos = min(topic_pos) OVER (PARTITION BY repo_id)
