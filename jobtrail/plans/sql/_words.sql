-- Shared macro-like CTE `body_words`: the words of each observation's body.
body_words AS (
    SELECT *, regexp_extract_all(lower(regexp_replace({unescape({unescape({unescape(content)})})}, '<[^>]*>', ' ', 'g')), '[\pL\pN]+') AS words
    FROM texts
)
