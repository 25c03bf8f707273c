SELECT snapshot_at, repo_id, full_name, stars, is_archived, pushed_at, source_topic
FROM search_items
WHERE bad_fields IS NULL
QUALIFY
    row_number() OVER (
        PARTITION BY snapshot_at, repo_id ORDER BY topic_pos, response_id, item_pos
    ) = 1
