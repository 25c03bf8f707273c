SELECT * EXCLUDE (response_id, topic_pos, item_pos, bad_fields)
FROM search_items
WHERE snapshot_at IN (SELECT run_at FROM search_run_validation WHERE passed)
QUALIFY
    row_number() OVER (
        PARTITION BY snapshot_at, repo_id ORDER BY topic_pos, response_id, item_pos
    ) = 1
