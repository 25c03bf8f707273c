SELECT * EXCLUDE (total_bytes, rank_by_avg_pct)
FROM mart_language_trends
WHERE rank_by_repos <= 20
ORDER BY rank_by_repos
