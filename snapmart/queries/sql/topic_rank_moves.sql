WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY snapshot_date, source_topic ORDER BY stars DESC, repo_id)
            AS topic_rank
    FROM daily_rows
    JOIN run_calendar USING (snapshot_date)
    WHERE NOT is_archived
)
SELECT
    r.snapshot_date, r.source_topic, r.topic_rank, r.repo_id, r.stars,
    p.topic_rank AS prev_rank,
    p.topic_rank - r.topic_rank AS rank_change
FROM ranked r
LEFT JOIN ranked p
    ON p.repo_id = r.repo_id
    AND p.source_topic = r.source_topic
    AND p.snapshot_date = r.prev_run_date
WHERE r.topic_rank <= 10
