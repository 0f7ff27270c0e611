-- Texts are handled as hexadecimal digits, two for each byte.
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(digits) // 2 AS n_bytes FROM documents),
bytes AS (
    SELECT doc_id, unnest(range(n_bytes)) AS place, unnest(regexp_extract_all(digits, '..')) AS byte FROM texts
),
windows AS (
    SELECT *,
        string_agg(byte, '') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 49 FOLLOWING) AS run
    FROM bytes
),
repeats AS (
    SELECT * EXCLUDE (run), strlen(run) = 100 AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats FROM windows
),
judged AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM repeats),
spans AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM judged)
SELECT doc_id, n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM (SELECT doc_id, n_bytes FROM texts) LEFT JOIN spans USING (doc_id)
GROUP BY doc_id, n_bytes
