SELECT repo_id, full_name, language, bytes, pct AS language_pct, snapshot_at
FROM latest_languages
