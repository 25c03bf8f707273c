SELECT
    response_id,
    0::BIGINT AS item_pos,
    run_at,
    topic,
    CASE
        WHEN status IN (403, 429) THEN 'rate_limited'
        WHEN status IS NULL THEN 'timeout'
        WHEN status <> 200 THEN 'http_error'
        ELSE 'malformed'
    END AS reason,
    NULL::VARCHAR AS bad_fields
FROM search_tries
WHERE NOT usable
UNION ALL
SELECT response_id, item_pos, snapshot_at, source_topic, 'incomplete', bad_fields
FROM search_items
WHERE bad_fields IS NOT NULL
