-- Texts are spelled in hexadecimal, two digits to a byte, so that they can be cut anywhere.
WITH bytes AS (
    SELECT doc_id, place, array_slice(digits, 2 * place + 1, 2 * place + 200) AS ahead
    FROM (
        SELECT doc_id, encode(hex(text)) AS digits, unnest(range(strlen(text))) AS place
        FROM documents
    )
),
judged AS (
    SELECT
        doc_id,
        place,
        decode(ahead[1:2]) AS byte,
        octet_length(ahead) = 200
            AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS repeats
    FROM bytes
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS gone
    FROM judged
),
spans AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT
    doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (gone) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM documents
LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
