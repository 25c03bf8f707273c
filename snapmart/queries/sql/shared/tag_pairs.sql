-- Tags that share current repos, in both directions.
SELECT
    a.tag,
    b.tag AS other,
    count(*) AS shared_repos,
    any_value(a.tag_repos + b.tag_repos) - count(*) AS either
FROM current_tags a
JOIN current_tags b ON a.repo_id = b.repo_id AND a.tag <> b.tag
GROUP BY a.tag, b.tag
