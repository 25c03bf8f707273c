SELECT
    endpoint,
    time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start,
    count(*) AS responses,
    count(*) FILTER (status IN (403, 429)) AS rate_limited,
    count(*) FILTER (status IS NULL OR status NOT IN (200, 403, 429)) AS failed,
    count(*) FILTER (attempt > 1) AS retries,
    sum(if(status IN (403, 429), coalesce(retry_after, 60), 0))::BIGINT AS wait_seconds
FROM (
    SELECT 'search' AS endpoint, response_id, fetched_at, attempt, status, retry_after
    FROM search_responses
    UNION
    SELECT 'languages', response_id, fetched_at, attempt, status, retry_after
    FROM language_responses
)
GROUP BY ALL
