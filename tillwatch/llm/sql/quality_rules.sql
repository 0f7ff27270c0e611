WITH parts AS MATERIALIZED (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 4)) AS start,
        unnest(list_transform(range(len(words) - 4), lambda i: array_to_string(words[i + 1:i + 5], ' '))) AS run
    FROM parts
),
repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(5) AS steps(step)
    GROUP BY doc_id
),
counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        len(list_filter(words, lambda word: lower(word) IN string_split(
            'a and are as at be by for from have in is it not of on or that the this to was with '
            || 'als auf das dem den der des die ein eine für im ist mit nicht sich und von zu '
            || 'au avec dans de du en est et la le les par pas pour que qui sur un une '
            || 'al con del el es las lo los no para por se su una y', ' '
        ))) AS n_stop_words,
        len(regexp_extract_all(whole, '\p{Lu}')) AS n_capitals,
        len(lines) AS n_lines,
        len(list_filter(lines, lambda line: regexp_matches(line, '^[\x20\x09-\x0D]*[-*•][\x20\x09-\x0D]'))) AS bullets,
        len(list_filter(lines, lambda line: line LIKE '%...' OR line LIKE '%…')) AS ellipses
    FROM parts LEFT JOIN repeated USING (doc_id)
),
judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 10, 'words', NULL),
        if(n_repeat_words > 0.2 * n_words, 'repeated_word_share', NULL),
        if(n_words >= 50 AND word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL),
        if(n_symbols > 0.1 * n_words, 'symbols_per_word', NULL),
        if(n_words >= 50 AND n_stop_words < 0.05 * n_words, 'stop_word_share', NULL),
        if(n_capitals > 0.3 * word_chars, 'capital_share', NULL),
        if(n_dup_lines > 0.5 * n_lines, 'duplicate_line_share', NULL),
        if(n_words >= 50 AND bullets > 0.9 * n_lines, 'bullet_line_share', NULL),
        if(n_words >= 50 AND ellipses > 0.3 * n_lines, 'ellipsis_line_share', NULL)
    ) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
