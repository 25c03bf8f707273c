-- The repo history without copies, with each row's date, tier and tags.
SELECT DISTINCT
    *,
    snapshot_at::DATE AS snapshot_date,
    CASE
        WHEN stars >= 10000 THEN 'very-popular'
        WHEN stars >= 1000 THEN 'popular'
        WHEN stars >= 100 THEN 'growing'
        ELSE 'niche'
    END AS popularity_tier,
    list_sort(list_distinct(regexp_extract_all(coalesce(topics, ''), '[^,]+'))) AS tags
FROM raw_repos
