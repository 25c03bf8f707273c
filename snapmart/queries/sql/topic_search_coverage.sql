WITH listed AS (
    SELECT trim(topic, ' ') AS source_topic, min(topic_pos) AS topic_pos
    FROM tracked_topics
    GROUP BY source_topic
),
ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY source_topic ORDER BY stars DESC, id) <= 50 AS selected
    FROM (
        SELECT DISTINCT id, stargazers_count AS stars, unnest(topics) AS source_topic
        FROM repo_catalog
        WHERE stargazers_count >= 100
    )
)
SELECT
    source_topic,
    topic_pos,
    count(id) AS matching_repos,
    count(*) FILTER (selected) AS selected_repos,
    (SELECT count(*) FROM topic_search_top_repos t WHERE t.topic_pos = listed.topic_pos)
        AS credited_repos,
    min(stars) FILTER (selected) AS lowest_stars
FROM listed
LEFT JOIN ranked USING (source_topic)
GROUP BY source_topic, topic_pos
