SELECT 'mart_trending_repos' AS dataset, count(*) AS row_count FROM mart_trending_repos
UNION ALL SELECT 'mart_language_trends', count(*) FROM mart_language_trends
UNION ALL SELECT 'summary_stats', count(*) FROM report_summary_stats
UNION ALL SELECT 'top_repos', count(*) FROM report_top_repos
UNION ALL SELECT 'tier_distribution', count(*) FROM report_tier_distribution
UNION ALL SELECT 'language_overview', count(*) FROM report_language_overview
UNION ALL SELECT 'all_repos', count(*) FROM report_all_repos
UNION ALL SELECT 'topics', count(*) FROM report_topics
UNION ALL SELECT 'filtered_repos', count(*) FROM report_filtered_repos
UNION ALL SELECT 'engagement', count(*) FROM report_engagement
