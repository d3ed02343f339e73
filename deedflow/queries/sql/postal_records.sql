-- The fields of each line of the directory file, as read and as trimmed.
WITH split AS (
    SELECT [
        if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS texts
    FROM postal_file_lines
    WHERE line_no > (SELECT min(line_no) FROM postal_file_lines)
        AND regexp_matches(line_text, '[^ \t]')
)
SELECT [
        if(f IN (
            '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
            '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ), NULL, f)
        FOR f IN texts
    ] AS fields,
    [regexp_replace(f, '^\p{Zs}+|\p{Zs}+$', '', 'g') FOR f IN fields] AS trimmed
FROM split
