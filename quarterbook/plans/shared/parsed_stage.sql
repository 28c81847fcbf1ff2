-- uses: validate_tax_ids
-- Staged expenses with their typed values, validation outcome and whether they load as facts.
WITH typed AS (
    SELECT staged.*, tax_digits, verdict,
        nullif(trim(reg_id, ' '), '') AS filer,
        nullif(trim(legal_name, ' '), '') AS trimmed_name,
        regexp_replace(legal_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stripped_name,
        try_cast(regexp_extract(fiscal_year, '^\d+$') AS SMALLINT) AS year_no,
        try_cast(regexp_extract(fiscal_quarter, '^\d+$') AS SMALLINT) AS quarter_no,
        try_cast(regexp_extract(amount, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(22, 2)) AS money
    FROM staged_expenses AS staged
    JOIN validate_tax_ids
        ON source_table = 'staged_expenses'
        AND tax_digits = regexp_replace(coalesce(tax_id, ''), '\D', '', 'g')
)
SELECT *,
    CASE
        WHEN coalesce(stripped_name, '') = '' THEN 'blank_name'
        WHEN money IS NULL OR money < 0 THEN 'bad_amount'
        WHEN verdict <> 'valid' THEN 'bad_tax_id'
        ELSE 'kept'
    END AS outcome,
    filer IS NOT NULL AND trimmed_name IS NOT NULL AND length(tax_digits) = 14
        AND year_no IS NOT NULL AND quarter_no IS NOT NULL AND money IS NOT NULL AS is_fact
FROM typed
