-- uses: parsed_lines
SELECT source_file, filer AS reg_id, account_code, fiscal_year, fiscal_quarter,
    fiscal_year::INTEGER * 10 + fiscal_quarter AS period_key, closing AS amount,
    CASE
        WHEN fiscal_year IS NULL THEN 'no_period'
        WHEN fiscal_quarter NOT BETWEEN 1 AND 4 THEN 'bad_quarter'
        WHEN filer IS NULL THEN 'no_reg_id'
        WHEN is_malformed THEN 'bad_amount'
        WHEN closing IS NULL THEN 'no_amount'
    END AS fault
FROM parsed_lines
WHERE is_expense
