SELECT repo_id, snapshot_date, stars, prev_date, star_delta, delta_per_day FROM daily_gains
