SELECT DISTINCT source_topic AS topic FROM current_repos ORDER BY topic
