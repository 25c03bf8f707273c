-- The items of usable search responses as flat rows, with the required fields that they lack.
WITH listed AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_pos
    FROM (
        SELECT response_id, run_at, topic, topic_pos, json_extract(page, '$.items[*]') AS items
        FROM search_tries
    )
),
flat AS (
    SELECT
        response_id,
        topic_pos,
        item_pos,
        (item ->> 'id')::BIGINT AS repo_id,
        item ->> 'name' AS name,
        item ->> 'full_name' AS full_name,
        item ->> '$.owner.login' AS owner_login,
        item ->> '$.owner.type' AS owner_type,
        item ->> 'description' AS description,
        item ->> 'language' AS primary_language,
        (item ->> 'stargazers_count')::BIGINT AS stars,
        (item ->> 'forks_count')::BIGINT AS forks,
        (item ->> 'open_issues_count')::BIGINT AS open_issues,
        (item ->> 'watchers_count')::BIGINT AS watchers,
        (item ->> 'fork')::BOOLEAN AS is_fork,
        (item ->> 'archived')::BOOLEAN AS is_archived,
        make_timestamp(epoch_us(
            try_cast(regexp_extract(item ->> 'created_at', iso) AS TIMESTAMPTZ)
        )) AS created_at,
        make_timestamp(epoch_us(
            try_cast(regexp_extract(item ->> 'pushed_at', iso) AS TIMESTAMPTZ)
        )) AS pushed_at,
        coalesce(array_to_string(item ->> '$.topics[*]', ','), '') AS topics,
        item ->> '$.license.spdx_id' AS license,
        item ->> 'html_url' AS html_url,
        topic AS source_topic,
        run_at AS snapshot_at
    FROM (SELECT *, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)$' AS iso FROM listed)
)
SELECT
    *,
    nullif(concat_ws(
        ',',
        if(is_archived IS NULL, 'archived', NULL),
        if(created_at IS NULL, 'created_at', NULL),
        if(is_fork IS NULL, 'fork', NULL),
        if(forks IS NULL, 'forks_count', NULL),
        if(full_name IS NULL, 'full_name', NULL),
        if(html_url IS NULL, 'html_url', NULL),
        if(repo_id IS NULL, 'id', NULL),
        if(name IS NULL, 'name', NULL),
        if(open_issues IS NULL, 'open_issues_count', NULL),
        if(owner_login IS NULL, 'owner.login', NULL),
        if(owner_type IS NULL, 'owner.type', NULL),
        if(pushed_at IS NULL, 'pushed_at', NULL),
        if(stars IS NULL, 'stargazers_count', NULL),
        if(watchers IS NULL, 'watchers_count', NULL)
    ), '') AS bad_fields
FROM flat
