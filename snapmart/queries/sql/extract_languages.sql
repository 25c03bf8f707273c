WITH answers AS (
    SELECT run_at AS snapshot_at, full_name, arg_max(sizes, response_id) AS sizes
    FROM language_tries
    WHERE sizes IS NOT NULL
    GROUP BY run_at, full_name
),
entries AS (
    SELECT
        repo_id,
        full_name,
        snapshot_at,
        unnest(map_keys(sizes)) AS language,
        unnest(map_values(sizes)) AS bytes,
        nullif(list_sum(map_values(sizes)), 0) AS total
    FROM extract_repos
    JOIN answers USING (snapshot_at, full_name)
)
SELECT
    repo_id,
    full_name,
    language,
    bytes,
    coalesce((bytes::HUGEINT * 20000 + total) // (2 * total), 0) / 100 AS pct,
    snapshot_at
FROM entries
