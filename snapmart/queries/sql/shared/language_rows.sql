-- The language history without copies, with each share as a whole number of hundredths.
SELECT DISTINCT *, snapshot_at::DATE AS snapshot_date, round(pct * 100)::HUGEINT AS hundredths
FROM raw_repo_languages
