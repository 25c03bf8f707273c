-- Language responses without redeliveries, and the sizes in the usable ones.
SELECT
    *,
    CASE
        WHEN list_has_all(['UBIGINT', 'BIGINT'], json_type(answer, '$.*'))
        THEN try_cast(answer::JSON AS MAP(VARCHAR, BIGINT))
    END AS sizes
FROM (
    SELECT DISTINCT
        *,
        if(status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT', body, NULL) AS answer
    FROM language_responses
)
