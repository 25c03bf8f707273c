-- One row per current repo and tag, with the number of repos that have the tag.
SELECT *, count(*) OVER (PARTITION BY tag) AS tag_repos
FROM (SELECT repo_id, unnest(tags) AS tag FROM current_repos)
