SELECT file_name,
    count(*) FILTER (line_no > 1) AS data_lines,
    count(*) FILTER (line_no > 1 AND line = '') AS blank_lines,
    count(*) FILTER (line_no > 1 AND line <> '' AND is_good IS NULL) AS bad_shape,
    count(*) FILTER (NOT is_good) AS bad_value,
    count(*) FILTER (is_good) AS good_lines,
    min(line_no) FILTER (line_no > 1 AND is_good IS NOT TRUE) AS first_bad_line
FROM transaction_csv_lines LEFT JOIN $parsed_lines USING (file_name, line_no)
GROUP BY file_name
