WITH listed AS (
    SELECT run_at, unnest(json_extract(page, '$.items[*]'))::MAP(VARCHAR, JSON) AS item
    FROM search_tries
),
top_fields AS (
    SELECT run_at, unnest(map_keys(item)) AS field, unnest(map_values(item)) AS value FROM listed
),
all_fields AS (
    SELECT * FROM top_fields
    UNION ALL
    SELECT run_at, field || '.' || unnest(map_keys(nested)), unnest(map_values(nested))
    FROM (SELECT *, try_cast(value AS MAP(VARCHAR, JSON)) AS nested FROM top_fields)
    WHERE field IN ('owner', 'license')
),
seen AS (
    SELECT run_at, field, count(*) AS has, count(*) FILTER (json_type(value) != 'NULL') AS fills
    FROM all_fields
    GROUP BY run_at, field
),
runs AS (SELECT run_at, count(*) AS items FROM listed GROUP BY run_at),
expected AS (
    SELECT
        run_at,
        true AS declared,
        unnest([
            'id', 'name', 'full_name', 'owner', 'owner.login', 'owner.type', 'description',
            'language', 'stargazers_count', 'forks_count', 'open_issues_count', 'watchers_count',
            'fork', 'archived', 'created_at', 'pushed_at', 'topics', 'license', 'license.spdx_id',
            'html_url'
        ]) AS field
    FROM runs
)
SELECT
    run_at,
    field,
    items,
    coalesce(has, 0) AS items_with_field,
    coalesce(fills, 0) AS items_with_value,
    coalesce(declared, false) AS declared
FROM seen
FULL JOIN expected USING (run_at, field)
JOIN runs USING (run_at)
