WITH owners AS (
    SELECT
        owner_login,
        count(*) AS repo_count,
        sum(stars)::BIGINT AS total_stars,
        first(repo_id ORDER BY stars DESC, repo_id) AS top_repo_id
    FROM current_repos
    WHERE owner_login IS NOT NULL
    GROUP BY owner_login
)
SELECT
    *,
    row_number() OVER best_first AS owner_rank,
    sum(total_stars) OVER best_first / nullif(sum(total_stars) OVER (), 0) AS cumulative_share
FROM owners
WINDOW best_first AS (ORDER BY total_stars DESC, owner_login)
