-- Each field of the well-formed lines after the header, with what it would be as a number or a time.
WITH fields AS (
    SELECT file_name, line_no, unnest(fields) AS field, generate_subscripts(fields, 1) AS position
    FROM (
        SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
        FROM transaction_csv_lines
    )
    WHERE line_no > 1 AND len(fields) = 9 AND array_to_string(fields, ',') = line
)
SELECT file_name, line_no, position,
    nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') AS text,
    if(text SIMILAR TO '-?[0-9]+', try_cast(text AS BIGINT), NULL) AS whole,
    if(text SIMILAR TO '-?[0-9]+(\.[0-9]+)?', try_cast(text AS DOUBLE), NULL) AS number,
    if(
        text SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?',
        try_cast(text || '+00' AS TIMESTAMPTZ),
        NULL
    ) AS instant
FROM fields
