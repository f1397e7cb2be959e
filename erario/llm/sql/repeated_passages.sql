-- What is left of each document without the bytes under a 50-byte string of an earlier one.
WITH encoded AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents
), pairs AS (
    SELECT doc_id, regexp_extract_all(digits, '..') AS bytes FROM encoded
), bytes AS (
    SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM pairs
), windows AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS content
    FROM bytes
), judged AS (
    SELECT *, length(content) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeats
    FROM windows
), covered AS (
    SELECT doc_id, place, byte,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
