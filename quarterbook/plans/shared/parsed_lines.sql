-- Ledger lines with trimmed ids, the file's period and both amounts parsed.
SELECT * EXCLUDE (amounts),
    amounts[1] AS opening,
    amounts[2] AS closing,
    coalesce(trim(closing_amount, ' ') <> '', false) AND amounts[2] IS NULL AS is_malformed
FROM (
    SELECT *,
        nullif(trim(reg_id, ' '), '') AS filer,
        nullif(trim(account_code, ' '), '') AS code,
        try_cast(regexp_extract(source_file, '(\d)T(\d{4})[^/]*$', 2) AS SMALLINT) AS fiscal_year,
        try_cast(regexp_extract(source_file, '(\d)T(\d{4})[^/]*$', 1) AS SMALLINT) AS fiscal_quarter,
        coalesce(regexp_matches(
            translate(description, 'aceinorstv', 'ACEINORSTV'), 'EVENTOS|SINISTROS|ASSISTENC'
        ), false) AS is_expense,
        [
            CASE WHEN regexp_full_match(replace(text, '.', ''), ' *[+-]?\d+(,\d+)? *')
                THEN try_cast(replace(replace(text, '.', ''), ',', '.') AS DECIMAL(22, 2))
            END
            FOR text IN [opening_amount, closing_amount]
        ] AS amounts
    FROM ledger_lines
)
