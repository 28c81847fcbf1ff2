-- uses: registry_file_lines
-- Landed rows and raw file lines in cleaned form, beside all fields repaired and trimmed.
WITH entries AS (
    SELECT 'files' AS origin, * FROM registry_file_lines
    UNION ALL BY NAME
    SELECT 'rows' AS origin, status, received_at,
        [reg_id, tax_id, legal_name, '', category, '', '', '', '', '', state_code] AS fields
    FROM registry_rows
), repaired AS (
    SELECT *, [
        coalesce(CASE WHEN regexp_full_match(field, '[\x00-\xFF]+') THEN try(decode(unhex(
            array_to_string([printf('%02x', unicode(c)) FOR c IN regexp_extract_all(field, '(?s).')], '')
        ))) END, field)
        FOR field IN fields
    ] AS mended
    FROM entries
), trimmed AS (
    SELECT *, [nullif(trim(field, ' '), '') FOR field IN mended] AS tidy FROM repaired
)
SELECT *,
    nullif(trim(fields[1], ' '), '') AS reg_id,
    nullif(regexp_replace(fields[2], '\D', '', 'g'), '') AS tax_id,
    tidy[3] AS legal_name,
    tidy[5] AS category,
    nullif(upper(regexp_extract(regexp_replace(fields[11], '[^A-Za-z]', '', 'g'), '^..')), '')
        AS state_code
FROM trimmed
