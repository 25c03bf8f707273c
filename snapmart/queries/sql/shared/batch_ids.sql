-- The batches of either incoming table.
SELECT batch_id FROM incoming_repos
UNION
SELECT batch_id FROM incoming_languages
