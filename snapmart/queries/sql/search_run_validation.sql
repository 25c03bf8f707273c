WITH tries AS (
    SELECT
        run_at,
        count(DISTINCT request_id) AS requests,
        requests - count(DISTINCT request_id) FILTER (usable) AS failed_requests,
        count(*) FILTER (status IN (403, 429)) AS rate_limited
    FROM search_tries
    GROUP BY run_at
)
SELECT
    run_at,
    requests,
    failed_requests,
    rate_limited,
    count(item_pos) AS item_count,
    count(bad_fields) AS incomplete_items,
    count(DISTINCT repo_id) FILTER (bad_fields IS NULL) AS repo_count,
    failed_requests = 0 AND count(bad_fields) = 0 AS passed
FROM tries
LEFT JOIN search_items ON snapshot_at = run_at
GROUP BY run_at, requests, failed_requests, rate_limited
