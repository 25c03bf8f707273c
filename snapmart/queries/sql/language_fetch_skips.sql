SELECT
    run_at,
    full_name,
    count(response_id) AS tries,
    arg_max_null(status, response_id) AS last_status,
    CASE
        WHEN tries = 0 THEN 'not_fetched'
        WHEN last_status IN (403, 429) THEN 'rate_limited'
        WHEN last_status IS NULL THEN 'timeout'
        WHEN last_status = 200 THEN 'malformed'
        ELSE 'http_error'
    END AS reason
FROM (
    SELECT DISTINCT snapshot_at AS run_at, full_name FROM search_items WHERE full_name IS NOT NULL
)
LEFT JOIN language_tries USING (run_at, full_name)
GROUP BY run_at, full_name
HAVING count(sizes) = 0
