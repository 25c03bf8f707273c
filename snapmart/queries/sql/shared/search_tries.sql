-- Search responses without redeliveries, and the body of the usable ones as JSON.
SELECT *, page IS NOT NULL AS usable
FROM (
    SELECT DISTINCT
        *,
        if(status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT', body, NULL) AS page
    FROM search_responses
)
