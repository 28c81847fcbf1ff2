-- Every non-empty line of the registry files, read as Latin-1 and split into unquoted fields.
WITH texts AS (
    SELECT file_name, array_to_string(
        [chr(('0x' || pair)::INTEGER) FOR pair IN regexp_extract_all(hex(file_bytes), '..')], ''
    ) AS text
    FROM registry_files
    WHERE starts_with(file_name, 'Relatorio_cadop') AND ends_with(file_name, '.csv')
), files AS (
    SELECT file_name, [line FOR line IN regexp_split_to_array(text, '\r?\n') IF line <> ''] AS lines
    FROM texts
)
SELECT file_name, line_no,
    CASE WHEN contains(file_name, 'canceladas') THEN 'CANCELADA' ELSE 'ATIVA' END AS status,
    [
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
    ] AS fields
FROM (SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
