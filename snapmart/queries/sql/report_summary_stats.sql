SELECT
    count(*) AS total_repos,
    count(DISTINCT owner_login) AS unique_owners,
    sum(stars)::BIGINT AS total_stars,
    max(snapshot_date) AS last_updated
FROM current_repos
